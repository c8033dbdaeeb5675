-- Both grids in modelling units.
SELECT
    source_dataset, valid_time, latitude, longitude,
    date_trunc('month', valid_time)::DATE AS date,
    t2m AS temp_2m_k,
    t2m - 273.15 AS temp_2m_c,
    tp AS precip_m,
    tp * 1000 AS precip_mm,
    ssrd AS solar_radiation_j_m2,
    u10 AS wind_u10,
    v10 AS wind_v10,
    sqrt(u10 ^ 2 + v10 ^ 2) AS wind_speed_10m
FROM (
    SELECT 'ERA5' AS source_dataset, * FROM combine_general_grid
    UNION ALL
    SELECT
        'ERA5-Land', valid_time, latitude, longitude,
        if(isnan(t2m), NULL, t2m), if(isnan(tp), NULL, tp),
        if(isnan(ssrd), NULL, ssrd), if(isnan(u10), NULL, u10), if(isnan(v10), NULL, v10)
    FROM land_grid
)
