-- Model features and log-price label of clean listings with a positive price.
WITH r AS (SELECT * FROM clean_listings WHERE price > 0),
med AS (SELECT median(CAST(bathrooms AS DOUBLE)) AS m FROM r),
top AS (SELECT location, row_number() OVER (ORDER BY count(*) DESC, location) - 1 AS i FROM r GROUP BY location
        ORDER BY count(*) DESC, location LIMIT 10)
SELECT r.seq, r.size_sqm, coalesce(CAST(r.bedrooms AS DOUBLE), 0.0) AS bedrooms,
  coalesce(CAST(r.bathrooms AS DOUBLE), (SELECT m FROM med)) AS bathrooms, CAST(r.amenity_count AS DOUBLE) AS amenity_count,
  CASE WHEN t.i = 0 THEN 1.0 ELSE 0.0 END AS loc_0, CASE WHEN t.i = 1 THEN 1.0 ELSE 0.0 END AS loc_1,
  CASE WHEN t.i = 2 THEN 1.0 ELSE 0.0 END AS loc_2, CASE WHEN t.i = 3 THEN 1.0 ELSE 0.0 END AS loc_3,
  CASE WHEN t.i = 4 THEN 1.0 ELSE 0.0 END AS loc_4, CASE WHEN t.i = 5 THEN 1.0 ELSE 0.0 END AS loc_5,
  CASE WHEN t.i = 6 THEN 1.0 ELSE 0.0 END AS loc_6, CASE WHEN t.i = 7 THEN 1.0 ELSE 0.0 END AS loc_7,
  CASE WHEN t.i = 8 THEN 1.0 ELSE 0.0 END AS loc_8, CASE WHEN t.i = 9 THEN 1.0 ELSE 0.0 END AS loc_9,
  ln(r.price_millions) AS label
FROM r LEFT JOIN top t USING (location)
