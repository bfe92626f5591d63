-- Quartiles, 1.5 IQR whiskers and outlier counts per (measure, location).
WITH v AS (
  SELECT 'price_millions' AS measure, location, price_millions AS x FROM clean_listings
  UNION ALL SELECT 'price_per_sqm', location, price_per_sqm FROM clean_listings),
q AS (
  SELECT measure, location, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3,
    count(*) AS listings FROM v WHERE x IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.measure, f.location, f.q1, f.med AS median, f.q3,
  min(CASE WHEN v.x >= f.lf THEN v.x END) AS lower_whisker,
  max(CASE WHEN v.x <= f.hf THEN v.x END) AS upper_whisker,
  CAST(count(CASE WHEN v.x < f.lf OR v.x > f.hf THEN 1 END) AS BIGINT) AS outliers,
  CAST(f.listings AS BIGINT) AS listings
FROM f JOIN v ON f.measure = v.measure AND f.location = v.location
GROUP BY f.measure, f.location, f.q1, f.med, f.q3, f.listings
