-- n, MAE, RMSE and R squared per (model, split) of the stored predictions.
SELECT model, split, CAST(count(*) AS BIGINT) AS n, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
FROM model_predictions GROUP BY model, split
