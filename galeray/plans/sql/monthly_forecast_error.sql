SELECT
    scenario, model, date,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'other' END AS season,
    count(*) AS n,
    avg(abs(p - y)) AS mae
FROM forecast_values
WHERE stage = 'test' AND y IS NOT NULL AND p IS NOT NULL
GROUP BY ALL
