-- Indicators of the 10 most mentioned amenities on each clean listing.
WITH m AS (SELECT a AS amenity, count(*) AS mentions FROM (SELECT unnest(amenities) AS a FROM clean_listings) GROUP BY a),
top AS (SELECT amenity, row_number() OVER (ORDER BY mentions DESC, amenity) - 1 AS i FROM m ORDER BY mentions DESC, amenity LIMIT 10),
n AS (SELECT list(amenity ORDER BY i) AS names FROM top)
SELECT c.seq,
  CASE WHEN list_contains(c.amenities, n.names[1]) THEN 1.0 ELSE 0.0 END AS amen_0,
  CASE WHEN list_contains(c.amenities, n.names[2]) THEN 1.0 ELSE 0.0 END AS amen_1,
  CASE WHEN list_contains(c.amenities, n.names[3]) THEN 1.0 ELSE 0.0 END AS amen_2,
  CASE WHEN list_contains(c.amenities, n.names[4]) THEN 1.0 ELSE 0.0 END AS amen_3,
  CASE WHEN list_contains(c.amenities, n.names[5]) THEN 1.0 ELSE 0.0 END AS amen_4,
  CASE WHEN list_contains(c.amenities, n.names[6]) THEN 1.0 ELSE 0.0 END AS amen_5,
  CASE WHEN list_contains(c.amenities, n.names[7]) THEN 1.0 ELSE 0.0 END AS amen_6,
  CASE WHEN list_contains(c.amenities, n.names[8]) THEN 1.0 ELSE 0.0 END AS amen_7,
  CASE WHEN list_contains(c.amenities, n.names[9]) THEN 1.0 ELSE 0.0 END AS amen_8,
  CASE WHEN list_contains(c.amenities, n.names[10]) THEN 1.0 ELSE 0.0 END AS amen_9
FROM clean_listings c, n
