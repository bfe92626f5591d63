-- Top 5 and bottom 3 (5 for the linear model) features of each model.
WITH r AS (
  SELECT model, feature, weight,
    row_number() OVER (PARTITION BY model ORDER BY weight DESC, feature) AS t,
    row_number() OVER (PARTITION BY model ORDER BY weight ASC, feature DESC) AS b
  FROM model_weights WHERE feature <> 'intercept')
SELECT model, 'top' AS side, CAST(t AS INTEGER) AS position, feature, weight FROM r WHERE t <= 5
UNION ALL
SELECT model, 'bottom', CAST(b AS INTEGER), feature, weight FROM r
WHERE b <= CASE WHEN model = 'Linear Regression' THEN 5 ELSE 3 END
