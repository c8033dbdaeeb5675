SELECT
    scenario, feature_spec, subset, model, stage,
    CASE WHEN model LIKE '%Baseline%' THEN 'baseline' WHEN model LIKE '%Ensemble%' THEN 'ensemble' ELSE 'model' END AS kind,
    count(*) AS row_count,
    count(*) - count(p) AS missing_predictions,
    sum(p) AS prediction_sum
FROM forecast_values
GROUP BY ALL
