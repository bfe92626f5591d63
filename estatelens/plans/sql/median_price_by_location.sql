-- The 15 locations with the highest median price in millions.
SELECT CAST(row_number() OVER (ORDER BY m DESC, location) AS INTEGER) AS rank, location,
  m AS median_price_millions, listings FROM (
  SELECT location, median(price_millions) AS m, CAST(count(*) AS BIGINT) AS listings
  FROM clean_listings GROUP BY location)
ORDER BY m DESC, location LIMIT 15
