SELECT
    source_dataset, latitude, longitude,
    count(DISTINCT valid_time) AS time_steps,
    count(coalesce(temp_2m_k, precip_m, solar_radiation_j_m2, wind_u10, wind_v10)) AS usable_steps,
    usable_steps > 0 AS is_valid
FROM grid_weather
GROUP BY source_dataset, latitude, longitude
