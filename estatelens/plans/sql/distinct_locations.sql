-- Distinct clean locations numbered by first appearance.
SELECT location, first_seq, CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS ordinal, listings FROM (
  SELECT location, min(seq) AS first_seq, CAST(count(*) AS BIGINT) AS listings FROM clean_listings GROUP BY location)
