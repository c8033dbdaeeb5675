-- The predictions that each revenue scenario lists, with their panel row if there is one.
SELECT revenue_scenario, model, stage, asset_id, date, p, r.* EXCLUDE (asset_id, date)
FROM forecast_values
JOIN (SELECT DISTINCT * FROM revenue_scenarios) USING (scenario, model)
LEFT JOIN revenue_panel r USING (asset_id, date)
WHERE p IS NOT NULL
