-- Median price with and without each of the 10 most mentioned amenities.
WITH m AS (
  SELECT a AS amenity, count(*) AS mentions FROM (SELECT unnest(amenities) AS a FROM clean_listings) GROUP BY a
), top AS (SELECT amenity FROM m ORDER BY mentions DESC, amenity LIMIT 10),
g AS (SELECT amenity, grp FROM top, (VALUES ('With'), ('Without')) v(grp)),
x AS (
  SELECT t.amenity, CASE WHEN list_contains(c.amenities, t.amenity) THEN 'With' ELSE 'Without' END AS grp, c.price_millions
  FROM top t, clean_listings c)
SELECT g.amenity, g.grp AS "group", median(x.price_millions) AS median_price_millions,
  CAST(count(x.price_millions) AS BIGINT) AS listings
FROM g LEFT JOIN x ON g.amenity = x.amenity AND g.grp = x.grp GROUP BY g.amenity, g.grp
