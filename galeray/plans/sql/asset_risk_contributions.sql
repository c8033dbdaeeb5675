SELECT
    revenue_scenario, fixed_share_assumption, model, stage, asset_id,
    avg(e) AS bias_contribution,
    avg(e * all_e) / nullif(sqrt(avg(all_e ^ 2)), 0) AS rmse_contribution,
    CASE WHEN min(all_a) < max(all_a) THEN covar_samp(a, all_a) / stddev_samp(all_a) END AS volatility_contribution,
    avg(a) - avg(a) FILTER (all_a <= threshold) AS downside_contribution
FROM (
    SELECT
        revenue_scenario, fixed_share_assumption, model, stage, asset_id, date, all_a, all_e, threshold,
        coalesce(sum(own.actual_revenue_gbp_blended), 0) AS a, coalesce(sum(own.revenue_error_gbp_blended), 0) AS e
    FROM (
        SELECT
            revenue_scenario, fixed_share_assumption, model, stage, date,
            actual_revenue_gbp_blended AS all_a, revenue_error_gbp AS all_e,
            quantile_cont(all_a, 0.1) OVER (PARTITION BY revenue_scenario, fixed_share_assumption, model, stage) AS threshold
        FROM portfolio_revenue
    )
    JOIN (SELECT DISTINCT revenue_scenario, model, stage, asset_id FROM asset_revenue) USING (revenue_scenario, model, stage)
    LEFT JOIN asset_revenue own USING (revenue_scenario, fixed_share_assumption, model, stage, asset_id, date)
    GROUP BY ALL
)
GROUP BY revenue_scenario, fixed_share_assumption, model, stage, asset_id
