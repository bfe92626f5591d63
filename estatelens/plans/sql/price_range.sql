-- Lowest and highest parsed price of deduplicated rows with price and location text.
SELECT min(p) AS min_price, max(p) AS max_price, CAST(count(p) AS BIGINT) AS priced_rows FROM (
  SELECT TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) AS p
  FROM dedup_raw_listings WHERE price_text IS NOT NULL AND location_text IS NOT NULL)
