-- Cleaned location of every row with location text, and its pair's first seq.
WITH r AS (
  SELECT seq, location_text,
    regexp_replace(regexp_replace(regexp_replace(split_part(location_text, ',', 1),
      '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'),
      '(?i)[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+(Area|Estate|Town)$', ''),
      '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS location
  FROM raw_listings WHERE location_text IS NOT NULL)
SELECT seq, location_text, location, min(seq) OVER (PARTITION BY location_text, location) AS first_seq FROM r
