-- One row per request id with the first failing form check.
SELECT request_id, size_sqm, bedrooms, bathrooms, amenity_count,
  coalesce(regexp_replace(location,
    '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), 'Other') AS location,
  requested_at,
  CASE WHEN size_sqm IS NULL OR NOT (size_sqm BETWEEN 10 AND 2000) THEN 'size'
       WHEN bedrooms IS NULL OR NOT (bedrooms BETWEEN 1 AND 10) THEN 'bedrooms'
       WHEN bathrooms IS NULL OR NOT (bathrooms BETWEEN 1 AND 10) THEN 'bathrooms'
       WHEN amenity_count IS NULL OR NOT (amenity_count BETWEEN 0 AND 20) THEN 'amenities' END AS reject_reason
FROM (SELECT DISTINCT * FROM price_requests)
