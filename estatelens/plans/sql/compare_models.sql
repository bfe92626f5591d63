-- Test metrics per model with its reporting order.
SELECT CAST(CASE model WHEN 'Linear Regression' THEN 1 WHEN 'Random Forest' THEN 2
    WHEN 'Tuned Random Forest' THEN 3 WHEN 'Gradient Boosting' THEN 4 END AS INTEGER) AS model_order,
  model, CAST(count(*) AS BIGINT) AS n, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
FROM model_predictions WHERE split = 'test' GROUP BY model
