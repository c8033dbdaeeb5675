WITH history AS (
    SELECT *, unnest(if(year = 2023, ['test'], ['validation', 'test'])) AS stage FROM clean_model_panel WHERE year <= 2023
), predicted AS (
    SELECT stage, asset_id, date, coalesce(month_mean, own_mean, fleet_mean) AS prediction
    FROM (SELECT *, if(year = 2023, 'validation', 'test') AS stage FROM clean_model_panel WHERE year >= 2023)
    LEFT JOIN (SELECT stage, avg(generation_per_mw) AS fleet_mean FROM history GROUP BY ALL) USING (stage)
    LEFT JOIN (SELECT stage, asset_id, avg(generation_per_mw) AS own_mean FROM history GROUP BY ALL)
        USING (stage, asset_id)
    LEFT JOIN (SELECT stage, asset_id, month, avg(generation_per_mw) AS month_mean FROM history GROUP BY ALL)
        USING (stage, asset_id, month)
), matched AS (
    SELECT *
    FROM predicted JOIN (
        SELECT * FROM clean_model_panel
        QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY fetch_id, time_key) = 1
    ) USING (asset_id, date)
), prices AS (
    SELECT date, 0.8 * avg(spot) OVER (ORDER BY date ROWS 11 PRECEDING) + 0.2 * spot AS blended_price
    FROM (SELECT DISTINCT date, power_price_gbp_mwh AS spot FROM matched)
), sums AS (
    SELECT
        stage, date,
        sum(generation_per_mw * capacity_mw * ownership_fraction * blended_price) AS y,
        sum(prediction * capacity_mw * ownership_fraction * blended_price) AS p
    FROM matched JOIN prices USING (date)
    GROUP BY ALL
)
SELECT
    stage,
    count(*) AS months,
    avg(abs(p - y)) AS mae,
    sqrt(avg((p - y) ^ 2)) AS rmse,
    avg(p - y) AS mean_bias,
    count(*) FILTER (y <= threshold) AS downside_month_count,
    avg(abs(p - y)) FILTER (y <= threshold) AS downside_mae,
    sqrt(avg((p - y) ^ 2) FILTER (y <= threshold)) AS downside_rmse,
    avg(p - y) FILTER (y <= threshold) AS downside_mean_bias,
    quantile_cont(y, 0.1) AS actual_p10,
    quantile_cont(p, 0.1) AS predicted_p10
FROM (SELECT *, quantile_cont(y, 0.1) OVER (PARTITION BY stage) AS threshold FROM sums)
GROUP BY stage
