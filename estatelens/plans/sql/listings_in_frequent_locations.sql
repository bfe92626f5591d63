-- Clean listings in the five most frequent locations.
WITH top AS (SELECT location FROM clean_listings GROUP BY location ORDER BY count(*) DESC, location LIMIT 5)
SELECT seq, location, price_millions, price_per_sqm FROM clean_listings WHERE location IN (SELECT location FROM top)
