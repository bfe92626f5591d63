-- Equal-width histograms of four clean columns; the last bin holds the maximum.
WITH v AS (
  SELECT 'price_millions' AS column_name, price_millions AS x FROM clean_listings
  UNION ALL SELECT 'size_sqm', size_sqm FROM clean_listings
  UNION ALL SELECT 'price_per_sqm', price_per_sqm FROM clean_listings
  UNION ALL SELECT 'amenity_count', CAST(amenity_count AS DOUBLE) FROM clean_listings),
s AS (
  SELECT column_name, min(x) AS lo, max(x) AS hi,
    CASE WHEN min(x) = max(x) THEN 1 ELSE
      CASE column_name WHEN 'price_millions' THEN 50 WHEN 'amenity_count' THEN 15 ELSE 30 END END AS bins
  FROM v WHERE x IS NOT NULL GROUP BY column_name),
w AS (SELECT *, (hi - lo) / bins AS w FROM s),
b AS (
  SELECT v.column_name, CASE WHEN w.w = 0 THEN 1 ELSE least(CAST(floor((v.x - w.lo) / w.w) AS BIGINT) + 1, w.bins) END AS bin
  FROM v JOIN w USING (column_name) WHERE v.x IS NOT NULL),
cnt AS (SELECT column_name, bin, count(*) AS listings FROM b GROUP BY ALL),
grid AS (SELECT column_name, lo, w, unnest(range(1, bins + 1)) AS bin FROM w)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
  CAST(coalesce(cnt.listings, 0) AS BIGINT) AS listings
FROM grid g LEFT JOIN cnt ON g.column_name = cnt.column_name AND g.bin = cnt.bin
