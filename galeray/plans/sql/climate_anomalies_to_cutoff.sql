SELECT
    line_id, asset_id, date,
    temp_2m_c - avg(temp_2m_c) FILTER (year(date) <= 2022) OVER season
        AS temp_2m_c_anomaly,
    precip_mm - avg(precip_mm) FILTER (year(date) <= 2022) OVER season
        AS precip_mm_anomaly,
    solar_radiation_j_m2 - avg(solar_radiation_j_m2) FILTER (year(date) <= 2022) OVER season
        AS solar_radiation_j_m2_anomaly,
    wind_speed_10m - avg(wind_speed_10m) FILTER (year(date) <= 2022) OVER season
        AS wind_speed_10m_anomaly
FROM panel_values
WINDOW season AS (PARTITION BY asset_id, month(date))
