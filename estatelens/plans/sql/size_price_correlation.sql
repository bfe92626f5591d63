-- Pearson correlation of size and price in millions; null when undefined.
SELECT CASE WHEN count(*) >= 2 AND var_pop(size_sqm) > 0 AND var_pop(price_millions) > 0
  THEN corr(price_millions, size_sqm) END AS correlation, CAST(count(*) AS BIGINT) AS pairs
FROM clean_listings
