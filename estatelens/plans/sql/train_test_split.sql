-- Seeded 80/20 split from a hash of the seed and the url.
SELECT seq, CASE WHEN CAST(('0x' || substr(md5('42:' || coalesce(url, '')), 1, 8)) AS BIGINT) % 100 < 20
  THEN 'test' ELSE 'train' END AS split
FROM clean_listings WHERE price > 0
