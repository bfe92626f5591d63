-- Mean price in millions per calendar month of creation.
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month_start,
  strftime(date_trunc('month', created_date), '%Y-%m') AS year_month,
  avg(price_millions) AS mean_price_millions, CAST(count(*) AS BIGINT) AS listings
FROM clean_listings WHERE created_date IS NOT NULL GROUP BY 1, 2
