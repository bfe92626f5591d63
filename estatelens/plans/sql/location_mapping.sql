-- First 20 distinct (raw, cleaned) location pairs by first appearance.
WITH r AS (
  SELECT seq, location_text,
    regexp_replace(regexp_replace(regexp_replace(split_part(location_text, ',', 1),
      '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'),
      '(?i)[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+(Area|Estate|Town)$', ''),
      '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS location
  FROM dedup_raw_listings WHERE price_text IS NOT NULL AND location_text IS NOT NULL
), p AS (SELECT location_text, location, min(seq) AS first_seq FROM r GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS position, location_text, location, first_seq
FROM p ORDER BY first_seq LIMIT 20
