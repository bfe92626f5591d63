-- Typed clean listings from the deduplicated raw rows.
WITH kept AS (
  SELECT * FROM dedup_raw_listings
  WHERE price_text IS NOT NULL AND location_text IS NOT NULL
), parsed AS (
  SELECT *,
    TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) AS price,
    lower(replace(size_text, ',', '')) AS st,
    regexp_replace(regexp_replace(regexp_replace(split_part(location_text, ',', 1),
        '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'),
        '(?i)[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+(Area|Estate|Town)$', ''),
        '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS location,
    TRY_CAST(NULLIF(regexp_extract(bedrooms_text, '[0-9]+', 0), '') AS INTEGER) AS bedrooms,
    TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+', 0), '') AS INTEGER) AS bathrooms,
    CAST(try_strptime(regexp_replace(regexp_replace(created_text,
        '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'), '^ | $', '', 'g'),
        '%d %B %Y') AS DATE) AS created_date,
    list_filter(list_transform(coalesce(amenities, []::VARCHAR[]), lambda x: regexp_replace(x,
        '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')),
        lambda x: x IS NOT NULL AND length(x) > 0) AS amen,
    list_filter(list_transform(coalesce(surroundings, []::VARCHAR[]), lambda x: regexp_replace(x,
        '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')),
        lambda x: x IS NOT NULL AND length(x) > 0) AS surr
  FROM kept
), sized AS (
  SELECT *,
    CASE WHEN regexp_matches(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre') THEN
      (CASE WHEN regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1) LIKE '%/%'
            THEN TRY_CAST(split_part(regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1), '/', 1) AS DOUBLE)
                 / NULLIF(TRY_CAST(split_part(regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1), '/', 2) AS DOUBLE), 0)
            ELSE TRY_CAST(regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1) AS DOUBLE) END) * CAST(4046.86 AS DOUBLE)
    ELSE coalesce(TRY_CAST(NULLIF(regexp_extract(st, '([0-9]+(?:\.[0-9]+)?)\s*(?:sqm|m²|square meter)', 1), '') AS DOUBLE),
                  TRY_CAST(NULLIF(regexp_extract(st, '([0-9]+(?:\.[0-9]+)?)\s*sq\.?\s*ft', 1), '') AS DOUBLE) * CAST(0.092903 AS DOUBLE))
    END AS size_sqm
  FROM parsed WHERE price IS NOT NULL
)
SELECT CAST(seq AS BIGINT) AS seq, title, property_type, location, bedrooms, bathrooms, size_sqm,
  amen AS amenities, surr AS surroundings, price, price / CAST(1000000 AS DOUBLE) AS price_millions,
  price / size_sqm AS price_per_sqm, CAST(len(amen) AS INTEGER) AS amenity_count,
  CAST(month(created_date) AS INTEGER) AS month, CAST(year(created_date) AS INTEGER) AS year,
  url, created_date
FROM sized WHERE size_sqm BETWEEN 10 AND 2000
