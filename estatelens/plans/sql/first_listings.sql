-- The ten clean listings with the smallest seq, with raw and parsed price and size.
SELECT c.seq, r.price_text, c.price_millions, r.size_text, c.size_sqm
FROM (SELECT * FROM clean_listings ORDER BY seq LIMIT 10) c JOIN raw_listings r USING (seq)
