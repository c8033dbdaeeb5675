WITH history AS (
    SELECT date, avg(spot) OVER (ORDER BY date ROWS 11 PRECEDING) AS historical_price
    FROM (SELECT date, avg(power_price_gbp_mwh) AS spot FROM revenue_panel GROUP BY date)
), variants AS (
    SELECT f.*, unnest([
        {assumption: 'standard', mw: owned_capacity_mw, fixed: fixed_reference_price_gbp_mwh},
        {assumption: 'ownership_once', mw: capacity_mw, fixed: fixed_reference_price_gbp_mwh},
        {assumption: 'full_price_history', mw: owned_capacity_mw, fixed: historical_price}
    ], recursive := true)
    FROM selected_forecasts f JOIN reference_price USING (revenue_scenario, date) JOIN history USING (date)
), totals AS (
    SELECT
        revenue_scenario, s AS fixed_share_assumption, model, stage, assumption,
        count(DISTINCT date) AS months,
        sum(generation_per_mw * mw * (s * fixed + (1 - s) * power_price_gbp_mwh)) AS actual_revenue_gbp_blended,
        sum(p * mw * (s * fixed + (1 - s) * power_price_gbp_mwh)) AS predicted_revenue_gbp_blended
    FROM (SELECT *, unnest([0.7, 0.8, 0.9]::DOUBLE[]) AS s FROM variants)
    GROUP BY ALL
)
SELECT
    t.*,
    100 * (t.actual_revenue_gbp_blended / nullif(b.actual_revenue_gbp_blended, 0) - 1) AS actual_change_pct,
    100 * (t.predicted_revenue_gbp_blended / nullif(b.predicted_revenue_gbp_blended, 0) - 1) AS predicted_change_pct
FROM totals t JOIN totals b USING (revenue_scenario, fixed_share_assumption, model, stage)
WHERE b.assumption = 'standard'
