-- Per raw column: non-null rows, distinct values, most frequent value and its count.
WITH v AS (
  SELECT 0 AS pos, 'seq' AS column_name, CAST(seq AS VARCHAR) AS k, CAST(seq AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 1 AS pos, 'title' AS column_name, CAST(title AS VARCHAR) AS k, CAST(title AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 2 AS pos, 'property_type' AS column_name, CAST(property_type AS VARCHAR) AS k, CAST(property_type AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 3 AS pos, 'price_text' AS column_name, CAST(price_text AS VARCHAR) AS k, CAST(price_text AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 4 AS pos, 'location_text' AS column_name, CAST(location_text AS VARCHAR) AS k, CAST(location_text AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 5 AS pos, 'bedrooms_text' AS column_name, CAST(bedrooms_text AS VARCHAR) AS k, CAST(bedrooms_text AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 6 AS pos, 'bathrooms_text' AS column_name, CAST(bathrooms_text AS VARCHAR) AS k, CAST(bathrooms_text AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 7 AS pos, 'size_text' AS column_name, CAST(size_text AS VARCHAR) AS k, CAST(size_text AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 8 AS pos, 'amenities' AS column_name, CAST(to_json(amenities) AS VARCHAR) AS k, '[' || array_to_string(list_transform(amenities, lambda x: coalesce(x, '')), ', ') || ']' AS r FROM raw_listings
  UNION ALL
  SELECT 9 AS pos, 'surroundings' AS column_name, CAST(to_json(surroundings) AS VARCHAR) AS k, '[' || array_to_string(list_transform(surroundings, lambda x: coalesce(x, '')), ', ') || ']' AS r FROM raw_listings
  UNION ALL
  SELECT 10 AS pos, 'created_text' AS column_name, CAST(created_text AS VARCHAR) AS k, CAST(created_text AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 11 AS pos, 'url' AS column_name, CAST(url AS VARCHAR) AS k, CAST(url AS VARCHAR) AS r FROM raw_listings
  UNION ALL
  SELECT 12 AS pos, 'scraped_at' AS column_name, CAST(scraped_at AS VARCHAR) AS k, CAST(scraped_at AS VARCHAR) AS r FROM raw_listings
), c AS (SELECT pos, column_name, k, any_value(r) AS r, count(*) AS n FROM v WHERE k IS NOT NULL GROUP BY ALL),
t AS (SELECT pos, column_name, sum(n) AS non_null, count(*) AS distinct_values, arg_min(r, (-n, r)) AS top_value,
        max(n) AS top_count FROM c GROUP BY ALL),
names AS (SELECT DISTINCT pos, column_name FROM v)
SELECT names.column_name, CAST(coalesce(non_null, 0) AS BIGINT) AS non_null, CAST(coalesce(distinct_values, 0) AS BIGINT) AS distinct_values,
  top_value, CAST(coalesce(top_count, 0) AS BIGINT) AS top_count
FROM names LEFT JOIN t USING (pos, column_name)
