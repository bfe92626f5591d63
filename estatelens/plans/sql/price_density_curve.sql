-- Gaussian kernel density at 200 points, scaled to the histogram bin width.
WITH v AS (
  SELECT 'price_millions' AS column_name, price_millions AS x FROM clean_listings
  UNION ALL SELECT 'size_sqm', size_sqm FROM clean_listings
  UNION ALL SELECT 'price_per_sqm', price_per_sqm FROM clean_listings),
s AS (
  SELECT column_name, count(x) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
    CASE column_name WHEN 'price_millions' THEN 50 ELSE 30 END AS bins
  FROM v WHERE x IS NOT NULL GROUP BY column_name),
k AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, (hi - lo) / bins AS w FROM s WHERE sd > 0),
p AS (SELECT column_name, lo, hi, h, w, unnest(range(0, 200)) AS point FROM k),
px AS (SELECT *, lo + point * (hi - lo) / 199 AS px FROM p)
SELECT px.column_name, CAST(px.point AS INTEGER) AS point, px.px AS x,
  sum(0.3989422804014327 * exp(-0.5 * ((px.px - v.x) / px.h) * ((px.px - v.x) / px.h))) / px.h * px.w AS density
FROM px JOIN v ON px.column_name = v.column_name WHERE v.x IS NOT NULL
GROUP BY px.column_name, px.point, px.px, px.h, px.w
