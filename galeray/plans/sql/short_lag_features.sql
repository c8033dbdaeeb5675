SELECT
    line_id, asset_id, date,
    lag(temp_2m_c) OVER series AS temp_2m_c_lag1,
    lag(precip_mm) OVER series AS precip_mm_lag1,
    lag(solar_radiation_j_m2) OVER series AS solar_radiation_j_m2_lag1,
    lag(wind_speed_10m) OVER series AS wind_speed_10m_lag1,
    lag(power_price_gbp_mwh) OVER series AS power_price_gbp_mwh_lag1,
    avg(temp_2m_c) OVER last3 AS temp_2m_c_roll3_mean,
    avg(precip_mm) OVER last3 AS precip_mm_roll3_mean,
    avg(solar_radiation_j_m2) OVER last3 AS solar_radiation_j_m2_roll3_mean,
    avg(wind_speed_10m) OVER last3 AS wind_speed_10m_roll3_mean
FROM panel_values
WINDOW
    series AS (PARTITION BY asset_id ORDER BY date, line_id),
    last3 AS (PARTITION BY asset_id ORDER BY date, line_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
