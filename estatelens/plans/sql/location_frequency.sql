-- The 10 locations with the most clean listings and their share.
SELECT CAST(row_number() OVER (ORDER BY listings DESC, location) AS INTEGER) AS rank, location, listings,
  listings / (SELECT CAST(count(*) AS DOUBLE) FROM clean_listings) AS share FROM (
  SELECT location, CAST(count(*) AS BIGINT) AS listings FROM clean_listings GROUP BY location)
ORDER BY listings DESC, location LIMIT 10
