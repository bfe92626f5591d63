-- First type word found in the lower-cased title, capitalised.
SELECT seq, pt AS property_type, coalesce(pt = property_type, false) AS matches_raw FROM (
  SELECT seq, property_type, CASE
    WHEN contains(lower(title), 'apartment') THEN 'Apartment'
    WHEN contains(lower(title), 'townhouse') THEN 'Townhouse'
    WHEN contains(lower(title), 'bungalow') THEN 'Bungalow'
    WHEN contains(lower(title), 'villa') THEN 'Villa'
    WHEN contains(lower(title), 'mansion') THEN 'Mansion'
    WHEN contains(lower(title), 'house') THEN 'House'
    WHEN contains(lower(title), 'land') THEN 'Land'
    WHEN contains(lower(title), 'commercial') THEN 'Commercial'
    ELSE 'Unknown' END AS pt
  FROM raw_listings)
