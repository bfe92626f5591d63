-- Missing values per raw listing column, and the row count.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST((SELECT count(*) FROM raw_listings) AS BIGINT) AS rows FROM (
  SELECT 'seq' AS column_name, count(*) - count(seq) AS null_count FROM raw_listings
  UNION ALL SELECT 'title', count(*) - count(title) FROM raw_listings
  UNION ALL SELECT 'property_type', count(*) - count(property_type) FROM raw_listings
  UNION ALL SELECT 'price_text', count(*) - count(price_text) FROM raw_listings
  UNION ALL SELECT 'location_text', count(*) - count(location_text) FROM raw_listings
  UNION ALL SELECT 'bedrooms_text', count(*) - count(bedrooms_text) FROM raw_listings
  UNION ALL SELECT 'bathrooms_text', count(*) - count(bathrooms_text) FROM raw_listings
  UNION ALL SELECT 'size_text', count(*) - count(size_text) FROM raw_listings
  UNION ALL SELECT 'amenities', count(*) - count(amenities) FROM raw_listings
  UNION ALL SELECT 'surroundings', count(*) - count(surroundings) FROM raw_listings
  UNION ALL SELECT 'created_text', count(*) - count(created_text) FROM raw_listings
  UNION ALL SELECT 'url', count(*) - count(url) FROM raw_listings
  UNION ALL SELECT 'scraped_at', count(*) - count(scraped_at) FROM raw_listings)
