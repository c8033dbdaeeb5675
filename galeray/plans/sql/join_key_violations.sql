SELECT asset_id, date, panel_rows, coalesce(n, 0) AS forecast_rows, forecast_rows * (panel_rows - 1) AS extra_rows
FROM (SELECT asset_id, date, count(*) AS panel_rows FROM asset_months GROUP BY ALL)
LEFT JOIN (SELECT asset_id, date, count(*) AS n FROM forecasts GROUP BY ALL) USING (asset_id, date)
WHERE panel_rows > 1
