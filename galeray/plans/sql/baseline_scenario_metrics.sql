SELECT
    scenario, model, stage,
    count(*) AS n,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(y) = max(y) THEN bool_and(p = y)::DOUBLE
        ELSE 1 - sum((p - y) ^ 2) / regr_sxx(p, y)
    END AS r2,
    100 * avg(abs(p - y) / greatest(abs(y), 1e-8)) AS mape_pct,
    100 * avg(abs(p - y) / greatest((abs(y) + abs(p)) / 2, 1e-8)) AS smape_pct,
    avg(p - y) AS mean_bias,
    CASE WHEN min(y) < max(y) AND min(p) < max(p) THEN corr(y, p) END AS corr
FROM (SELECT *, generation_per_mw AS y FROM scenario_baselines)
UNPIVOT (p FOR model IN (Baseline_AssetMean, Baseline_AssetMonthSeasonal, Baseline_LastValue))
WHERE scenario IN (SELECT scenario FROM split_audit WHERE status = 'ok')
GROUP BY scenario, model, stage
