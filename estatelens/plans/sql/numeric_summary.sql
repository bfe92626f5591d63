-- Count, mean, sample stddev, min, quartiles and max of six clean columns.
WITH v AS (
  SELECT 'price' AS column_name, 1 AS pos, price AS x FROM clean_listings
  UNION ALL SELECT 'price_millions', 2, price_millions FROM clean_listings
  UNION ALL SELECT 'size_sqm', 3, size_sqm FROM clean_listings
  UNION ALL SELECT 'price_per_sqm', 4, price_per_sqm FROM clean_listings
  UNION ALL SELECT 'bedrooms', 5, CAST(bedrooms AS DOUBLE) FROM clean_listings
  UNION ALL SELECT 'bathrooms', 6, CAST(bathrooms AS DOUBLE) FROM clean_listings
)
SELECT column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
