-- The worst linear-model test errors with listing facts beside them.
WITH w AS (
  SELECT CAST(row_number() OVER (ORDER BY abs(predicted - actual) DESC, seq) AS INTEGER) AS rank, seq,
    abs(predicted - actual) AS abs_error
  FROM model_predictions WHERE model = 'Linear Regression' AND split = 'test'
  ORDER BY abs(predicted - actual) DESC, seq LIMIT 5)
SELECT w.rank, w.seq, w.abs_error, c.price_millions, c.location, c.size_sqm, c.bedrooms, c.bathrooms
FROM w LEFT JOIN clean_listings c USING (seq)
