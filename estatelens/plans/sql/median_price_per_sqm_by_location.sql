-- The 15 locations with the highest median price per square metre.
SELECT CAST(row_number() OVER (ORDER BY m DESC, location) AS INTEGER) AS rank, location,
  m AS median_price_per_sqm, listings FROM (
  SELECT location, median(price_per_sqm) AS m, CAST(count(*) AS BIGINT) AS listings
  FROM clean_listings GROUP BY location)
ORDER BY m DESC, location LIMIT 15
