-- Pearson correlation of every ordered pair of six clean columns, pairwise complete.
WITH c AS (SELECT price AS c1, size_sqm AS c2, CAST(bedrooms AS DOUBLE) AS c3, CAST(bathrooms AS DOUBLE) AS c4,
                  CAST(amenity_count AS DOUBLE) AS c5, price_per_sqm AS c6 FROM clean_listings),
names(i, nm) AS (VALUES (1, 'price'), (2, 'size_sqm'), (3, 'bedrooms'), (4, 'bathrooms'), (5, 'amenity_count'), (6, 'price_per_sqm')),
long AS (
  SELECT a.nm AS col_a, b.nm AS col_b, a.i = b.i AS diag,
    CASE a.i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 ELSE c6 END AS x,
    CASE b.i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 ELSE c6 END AS y
  FROM c, names a, names b)
SELECT col_a, col_b,
  CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN (CASE WHEN bool_and(diag) THEN 1.0 ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END) END AS correlation,
  CAST(regr_count(y, x) AS BIGINT) AS pairs
FROM long GROUP BY col_a, col_b
