SELECT
    * EXCLUDE (
        capacity_mw, ownership_fraction, power_price_gbp_mwh, power_price_gbp_mwh_lag1, year_num, month_num, quarter_num
    ),
    CASE WHEN year_num < 2023 THEN 'train' WHEN year_num = 2023 THEN 'validation' ELSE 'test' END AS stage
FROM panel_values
JOIN short_lag_features USING (line_id, asset_id, date)
JOIN long_climate_features USING (line_id, asset_id, date)
JOIN target_history_features USING (line_id, asset_id, date)
JOIN climate_anomalies USING (line_id, asset_id, date)
JOIN calendar_features USING (line_id, asset_id, date)
JOIN interaction_features USING (line_id, asset_id, date)
