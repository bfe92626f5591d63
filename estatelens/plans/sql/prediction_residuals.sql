-- Residual and absolute error of every stored prediction.
SELECT seq, model, split, actual, predicted, actual - predicted AS residual, abs(actual - predicted) AS abs_error
FROM model_predictions
