-- The model with the lowest test RMSE and the one with the lowest test MAE.
WITH m AS (
  SELECT model, coalesce(CASE model WHEN 'Linear Regression' THEN 1 WHEN 'Random Forest' THEN 2
      WHEN 'Tuned Random Forest' THEN 3 WHEN 'Gradient Boosting' THEN 4 END, 5) AS o,
    avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse
  FROM model_predictions WHERE split = 'test' GROUP BY model)
SELECT * FROM (SELECT 'rmse' AS criterion, model, rmse AS value, mae AS model_mae FROM m ORDER BY rmse, o, model LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'mae', model, mae, mae FROM m ORDER BY mae, o, model LIMIT 1)
