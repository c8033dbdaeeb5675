SELECT
    scenario, stage, model,
    row_number() OVER (PARTITION BY scenario, stage ORDER BY round(rmse, 10), round(mae, 10), model)::INT AS rank,
    rmse, mae, r2
FROM forecast_metrics
