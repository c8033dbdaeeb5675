SELECT
    line_id, asset_id, date,
    lag(temp_2m_c, 3) OVER series AS temp_2m_c_lag3,
    lag(precip_mm, 3) OVER series AS precip_mm_lag3,
    lag(solar_radiation_j_m2, 3) OVER series AS solar_radiation_j_m2_lag3,
    lag(wind_speed_10m, 3) OVER series AS wind_speed_10m_lag3,
    lag(temp_2m_c, 6) OVER series AS temp_2m_c_lag6,
    lag(precip_mm, 6) OVER series AS precip_mm_lag6,
    lag(solar_radiation_j_m2, 6) OVER series AS solar_radiation_j_m2_lag6,
    lag(wind_speed_10m, 6) OVER series AS wind_speed_10m_lag6,
    lag(temp_2m_c, 12) OVER series AS temp_2m_c_lag12,
    lag(precip_mm, 12) OVER series AS precip_mm_lag12,
    lag(solar_radiation_j_m2, 12) OVER series AS solar_radiation_j_m2_lag12,
    lag(wind_speed_10m, 12) OVER series AS wind_speed_10m_lag12,
    if(count(temp_2m_c) OVER last6 >= 2, avg(temp_2m_c) OVER last6, NULL)
        AS temp_2m_c_roll6_mean,
    if(count(precip_mm) OVER last6 >= 2, avg(precip_mm) OVER last6, NULL)
        AS precip_mm_roll6_mean,
    if(count(solar_radiation_j_m2) OVER last6 >= 2, avg(solar_radiation_j_m2) OVER last6, NULL)
        AS solar_radiation_j_m2_roll6_mean,
    if(count(wind_speed_10m) OVER last6 >= 2, avg(wind_speed_10m) OVER last6, NULL)
        AS wind_speed_10m_roll6_mean,
    if(count(temp_2m_c) OVER last12 >= 4, avg(temp_2m_c) OVER last12, NULL)
        AS temp_2m_c_roll12_mean,
    if(count(precip_mm) OVER last12 >= 4, avg(precip_mm) OVER last12, NULL)
        AS precip_mm_roll12_mean,
    if(count(solar_radiation_j_m2) OVER last12 >= 4, avg(solar_radiation_j_m2) OVER last12, NULL)
        AS solar_radiation_j_m2_roll12_mean,
    if(count(wind_speed_10m) OVER last12 >= 4, avg(wind_speed_10m) OVER last12, NULL)
        AS wind_speed_10m_roll12_mean,
    if(count(temp_2m_c) OVER last6 >= 3, stddev_samp(temp_2m_c) OVER last6, NULL)
        AS temp_2m_c_roll6_std,
    if(count(precip_mm) OVER last6 >= 3, stddev_samp(precip_mm) OVER last6, NULL)
        AS precip_mm_roll6_std,
    if(count(solar_radiation_j_m2) OVER last6 >= 3, stddev_samp(solar_radiation_j_m2) OVER last6, NULL)
        AS solar_radiation_j_m2_roll6_std,
    if(count(wind_speed_10m) OVER last6 >= 3, stddev_samp(wind_speed_10m) OVER last6, NULL)
        AS wind_speed_10m_roll6_std
FROM panel_values
WINDOW
    series AS (PARTITION BY asset_id ORDER BY date, line_id),
    last6 AS (PARTITION BY asset_id ORDER BY date, line_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    last12 AS (PARTITION BY asset_id ORDER BY date, line_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
