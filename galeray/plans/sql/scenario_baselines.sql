-- The three baseline forecasts of every scenario's validation and test rows.
WITH history AS (
    SELECT * REPLACE ('validation' AS stage) FROM scenario_rows WHERE stage = 'train'
    UNION ALL
    SELECT * REPLACE ('test' AS stage) FROM scenario_rows WHERE stage <> 'test'
), fleet AS (
    SELECT scenario, stage, avg(generation_per_mw) AS fleet_mean FROM history GROUP BY ALL
), assets AS (
    SELECT
        scenario, stage, asset_id,
        avg(generation_per_mw) AS own_mean,
        last(generation_per_mw ORDER BY date, line_id) AS latest
    FROM history
    GROUP BY ALL
), seasons AS (
    SELECT scenario, stage, asset_id, month(date) AS month, avg(generation_per_mw) AS month_mean FROM history GROUP BY ALL
)
SELECT
    scenario, line_id, asset_id, date, stage, generation_per_mw,
    coalesce(own_mean, fleet_mean) AS Baseline_AssetMean,
    coalesce(month_mean, own_mean, fleet_mean) AS Baseline_AssetMonthSeasonal,
    coalesce(latest, fleet_mean) AS Baseline_LastValue
FROM (SELECT *, month(date) AS month FROM scenario_rows WHERE stage <> 'train')
LEFT JOIN fleet USING (scenario, stage)
LEFT JOIN assets USING (scenario, stage, asset_id)
LEFT JOIN seasons USING (scenario, stage, asset_id, month)
