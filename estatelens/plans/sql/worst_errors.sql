-- The five linear-model test rows with the largest absolute error.
SELECT CAST(row_number() OVER (ORDER BY abs(predicted - actual) DESC, seq) AS INTEGER) AS rank, seq, actual, predicted,
  abs(predicted - actual) AS abs_error
FROM model_predictions WHERE model = 'Linear Regression' AND split = 'test'
ORDER BY abs(predicted - actual) DESC, seq LIMIT 5
