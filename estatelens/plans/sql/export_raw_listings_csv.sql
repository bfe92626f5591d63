-- The raw table as the CSV text it writes: lists joined with ', '.
SELECT title, property_type, price_text, location_text, bedrooms_text, bathrooms_text, size_text,
  array_to_string(amenities, ', ') AS amenities, array_to_string(surroundings, ', ') AS surroundings,
  created_text, url
FROM raw_listings
