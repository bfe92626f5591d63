-- Level index of every clean location against the first in sorted order.
WITH l AS (SELECT location, row_number() OVER (ORDER BY location) AS pos FROM (SELECT DISTINCT location FROM clean_listings))
SELECT c.seq, c.location, CAST(CASE WHEN l.pos > 1 THEN l.pos - 2 END AS INTEGER) AS location_level,
  CAST((SELECT count(*) FROM l) - 1 AS INTEGER) AS levels
FROM clean_listings c JOIN l USING (location)
