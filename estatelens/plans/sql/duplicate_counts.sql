-- Surplus rows per key, counted on the untouched raw table.
SELECT key_name, CAST(n AS BIGINT) AS rows, CAST(d AS BIGINT) AS distinct_keys, CAST(n - d AS BIGINT) AS surplus FROM (
  SELECT 'url' AS key_name, (SELECT count(*) FROM raw_listings) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT url FROM raw_listings)) AS d
  UNION ALL
  SELECT 'title_price', (SELECT count(*) FROM raw_listings),
         (SELECT count(*) FROM (SELECT DISTINCT title, price_text FROM raw_listings))
)
