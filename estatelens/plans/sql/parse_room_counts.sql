-- First run of ASCII digits in the room texts.
SELECT seq,
  TRY_CAST(NULLIF(regexp_extract(bedrooms_text, '[0-9]+', 0), '') AS INTEGER) AS bedrooms,
  TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+', 0), '') AS INTEGER) AS bathrooms
FROM raw_listings
