SELECT
    m.* EXCLUDE (level),
    r.std_dev AS predicted_revenue_volatility,
    r.p10 AS predicted_revenue_p10,
    r.p05 AS predicted_revenue_p05,
    r.min AS predicted_revenue_worst_month,
    row_number() OVER (
        PARTITION BY revenue_scenario, fixed_share_assumption ORDER BY round(rmse, 4), round(mae, 4), model
    )::INT AS rank
FROM portfolio_metrics m JOIN portfolio_risk r USING (revenue_scenario, fixed_share_assumption, model, stage)
WHERE r.series = 'predicted' AND stage = (SELECT min(stage) FROM portfolio_metrics)
