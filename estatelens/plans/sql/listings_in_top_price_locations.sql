-- Clean listings in the 15 locations with the highest median price.
WITH top AS (
  SELECT location, CAST(row_number() OVER (ORDER BY median(price_millions) DESC, location) AS INTEGER) AS location_rank
  FROM clean_listings GROUP BY location ORDER BY median(price_millions) DESC, location LIMIT 15)
SELECT c.seq, c.location, t.location_rank, c.price_millions, c.price_per_sqm FROM clean_listings c JOIN top t USING (location)
