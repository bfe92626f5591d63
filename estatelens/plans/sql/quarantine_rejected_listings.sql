-- Raw rows cleaning removes, with the first stage that removes them.
WITH uf AS (SELECT url, min(seq) AS url_kept FROM raw_listings GROUP BY url),
a AS (SELECT r.*, uf.url_kept FROM raw_listings r JOIN uf ON r.url IS NOT DISTINCT FROM uf.url),
tf AS (SELECT title, price_text, min(seq) AS tp_kept FROM a WHERE seq = url_kept GROUP BY title, price_text),
b AS (SELECT a.*, tf.tp_kept FROM a LEFT JOIN tf ON a.title IS NOT DISTINCT FROM tf.title
        AND a.price_text IS NOT DISTINCT FROM tf.price_text),
r AS (
  SELECT seq, CASE
    WHEN seq <> url_kept THEN 'duplicate_url'
    WHEN seq <> tp_kept THEN 'duplicate_title_price'
    WHEN price_text IS NULL OR location_text IS NULL THEN 'missing_price_or_location'
    WHEN TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) IS NULL THEN 'price_unparsed'
    WHEN seq NOT IN (SELECT seq FROM clean_listings) THEN 'size_out_of_range' END AS reason,
    CASE WHEN seq <> url_kept THEN url_kept WHEN seq <> tp_kept THEN tp_kept END AS kept_seq
  FROM b)
SELECT seq, reason, CAST(kept_seq AS BIGINT) AS kept_seq FROM r WHERE reason IS NOT NULL
