-- Rows left after each cleaning stage.
WITH u AS (SELECT * FROM raw_listings WHERE seq IN (SELECT min(seq) FROM raw_listings GROUP BY url)),
d AS (SELECT * FROM u WHERE seq IN (SELECT min(seq) FROM u GROUP BY title, price_text)),
c AS (SELECT * FROM d WHERE price_text IS NOT NULL AND location_text IS NOT NULL),
p AS (SELECT * FROM c WHERE TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) IS NOT NULL),
counts AS (
  SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM raw_listings) AS rows
  UNION ALL SELECT 2, 'dedup_url', (SELECT count(*) FROM u)
  UNION ALL SELECT 3, 'dedup_title_price', (SELECT count(*) FROM d)
  UNION ALL SELECT 4, 'critical_present', (SELECT count(*) FROM c)
  UNION ALL SELECT 5, 'price_parsed', (SELECT count(*) FROM p)
  UNION ALL SELECT 6, 'size_in_range', (SELECT count(*) FROM clean_listings))
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(rows AS BIGINT) AS rows,
  CAST(coalesce(lag(rows) OVER (ORDER BY stage_order) - rows, 0) AS BIGINT) AS removed
FROM counts
