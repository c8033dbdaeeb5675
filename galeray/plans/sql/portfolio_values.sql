-- Monthly portfolio revenue with one row per side.
SELECT revenue_scenario, fixed_share_assumption, model, stage, series, value
FROM portfolio_revenue
UNPIVOT (value FOR series IN (actual_revenue_gbp_blended AS actual, predicted_revenue_gbp_blended AS predicted))
