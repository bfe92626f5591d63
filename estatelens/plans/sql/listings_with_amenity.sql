-- Whether each clean listing has 'Garden', as a whole item and as a substring.
SELECT seq, list_contains(amenities, 'Garden') AS has_item,
  contains(array_to_string(amenities, ', '), 'Garden') AS has_substring FROM clean_listings
