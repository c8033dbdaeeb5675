SELECT
    *,
    avg(power_price_gbp_mwh) OVER last12 AS fixed_reference_price_gbp_mwh,
    count(*) OVER last12::INT AS months_used
FROM (
    SELECT revenue_scenario, date, arg_min(power_price_gbp_mwh, line_id) AS power_price_gbp_mwh
    FROM selected_forecasts JOIN revenue_scenario_status USING (revenue_scenario)
    WHERE status = 'ok'
    GROUP BY ALL
)
WINDOW last12 AS (PARTITION BY revenue_scenario ORDER BY date ROWS 11 PRECEDING)
