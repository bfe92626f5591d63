-- Price from the displayed price text: keep ASCII digits and dots, read a number.
SELECT seq, price_text, p AS price, p / CAST(1000000 AS DOUBLE) AS price_millions FROM (
  SELECT seq, price_text, TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) AS p
  FROM raw_listings)
