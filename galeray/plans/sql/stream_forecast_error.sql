SELECT scenario, model, stage, n, mae, rmse, mean_bias FROM forecast_metrics
