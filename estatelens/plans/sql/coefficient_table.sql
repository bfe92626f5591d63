-- Linear-model intercept first, then coefficients from largest to smallest.
SELECT 0 AS position, feature, weight AS coefficient FROM model_weights
WHERE model = 'Linear Regression' AND feature = 'intercept'
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY weight DESC, feature) AS INTEGER), feature, weight FROM model_weights
WHERE model = 'Linear Regression' AND feature <> 'intercept'
