-- Least-squares line of price in millions on size.
SELECT CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
  CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_std_error
FROM (SELECT regr_count(price_millions, size_sqm) AS n, regr_sxx(price_millions, size_sqm) AS sxx,
  regr_syy(price_millions, size_sqm) AS syy, regr_sxy(price_millions, size_sqm) AS sxy,
  regr_avgx(price_millions, size_sqm) AS mx, regr_avgy(price_millions, size_sqm) AS my FROM clean_listings)
