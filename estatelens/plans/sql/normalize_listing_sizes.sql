-- Square metres by unit priority: acre, then metric, then square feet.
SELECT seq, size_text,
  CASE WHEN regexp_matches(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre') THEN
    (CASE WHEN regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1) LIKE '%/%'
          THEN TRY_CAST(split_part(regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1), '/', 1) AS DOUBLE)
               / NULLIF(TRY_CAST(split_part(regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1), '/', 2) AS DOUBLE), 0)
          ELSE TRY_CAST(regexp_extract(st, '([0-9]+/[0-9]+|[0-9]+(?:\.[0-9]+)?)\s*-?\s*acre', 1) AS DOUBLE) END) * CAST(4046.86 AS DOUBLE)
  ELSE coalesce(TRY_CAST(NULLIF(regexp_extract(st, '([0-9]+(?:\.[0-9]+)?)\s*(?:sqm|m²|square meter)', 1), '') AS DOUBLE),
                TRY_CAST(NULLIF(regexp_extract(st, '([0-9]+(?:\.[0-9]+)?)\s*sq\.?\s*ft', 1), '') AS DOUBLE) * CAST(0.092903 AS DOUBLE))
  END AS size_sqm
FROM (SELECT seq, size_text, lower(replace(size_text, ',', '')) AS st FROM raw_listings)
