SELECT
    asset_id, date,
    avg(temp_2m_k) AS temp_2m_k,
    avg(temp_2m_c) AS temp_2m_c,
    avg(precip_m) AS precip_m,
    avg(precip_mm) AS precip_mm,
    avg(solar_radiation_j_m2) AS solar_radiation_j_m2,
    avg(wind_u10) AS wind_u10,
    avg(wind_v10) AS wind_v10,
    avg(wind_speed_10m) AS wind_speed_10m,
    source_dataset, selected_grid_lat, selected_grid_lon, extraction_note,
    count(*) AS source_rows
FROM build_asset_climate
GROUP BY ALL
