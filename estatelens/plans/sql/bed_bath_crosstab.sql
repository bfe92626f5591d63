-- Counts over the grid of observed bedroom and bathroom values.
WITH b AS (SELECT * FROM clean_listings WHERE bedrooms IS NOT NULL AND bathrooms IS NOT NULL)
SELECT beds.bedrooms, baths.bathrooms, CAST(count(b.seq) AS BIGINT) AS listings
FROM (SELECT DISTINCT bedrooms FROM b) beds CROSS JOIN (SELECT DISTINCT bathrooms FROM b) baths
LEFT JOIN b ON b.bedrooms = beds.bedrooms AND b.bathrooms = baths.bathrooms
GROUP BY beds.bedrooms, baths.bathrooms
