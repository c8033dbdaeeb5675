SELECT
    scenario, model,
    row_number() OVER (PARTITION BY scenario ORDER BY round(rmse, 10), model)::INT AS rank,
    rmse AS validation_rmse
FROM forecast_metrics
WHERE stage = 'validation' AND NOT regexp_matches(model, 'Baseline|Ensemble')
QUALIFY rank <= 3
