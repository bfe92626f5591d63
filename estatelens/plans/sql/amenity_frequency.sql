-- The 10 most mentioned amenities; listings counts each listing once.
WITH m AS (
  SELECT a AS amenity, CAST(count(*) AS BIGINT) AS mentions FROM (SELECT unnest(amenities) AS a FROM clean_listings) GROUP BY a
), l AS (
  SELECT a AS amenity, CAST(count(*) AS BIGINT) AS listings FROM (SELECT unnest(list_distinct(amenities)) AS a FROM clean_listings) GROUP BY a
)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, amenity) AS INTEGER) AS rank, amenity, mentions, listings
FROM m JOIN l USING (amenity) ORDER BY mentions DESC, amenity LIMIT 10
