WITH votes AS (
    SELECT scenario, stage, asset_id, date, model, members, avg(p) AS vote, sum(y) AS actual_sum, count(y) AS actuals
    FROM forecast_values
    JOIN (SELECT scenario, model, count(*) OVER (PARTITION BY scenario)::INT AS members FROM top_models)
        USING (scenario, model)
    WHERE p IS NOT NULL AND members > 1
    GROUP BY ALL
)
SELECT
    scenario, stage, asset_id, date, 'Ensemble_AvgTop3' AS model, members,
    sum(actual_sum) / sum(actuals) AS generation_per_mw,
    avg(vote) AS prediction
FROM votes
GROUP BY scenario, stage, asset_id, date, members
HAVING count(*) = members
