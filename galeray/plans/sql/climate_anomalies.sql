SELECT
    line_id, asset_id, date,
    temp_2m_c - avg(temp_2m_c) OVER season AS temp_2m_c_anomaly,
    precip_mm - avg(precip_mm) OVER season AS precip_mm_anomaly,
    solar_radiation_j_m2 - avg(solar_radiation_j_m2) OVER season AS solar_radiation_j_m2_anomaly,
    wind_speed_10m - avg(wind_speed_10m) OVER season AS wind_speed_10m_anomaly,
    abs(temp_2m_c_anomaly) AS temp_2m_c_anomaly_abs,
    abs(precip_mm_anomaly) AS precip_mm_anomaly_abs,
    abs(solar_radiation_j_m2_anomaly) AS solar_radiation_j_m2_anomaly_abs,
    abs(wind_speed_10m_anomaly) AS wind_speed_10m_anomaly_abs
FROM panel_values
WINDOW season AS (PARTITION BY asset_id, month(date))
