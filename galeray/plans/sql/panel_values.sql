-- The modelling panel with NaN as null.
SELECT * REPLACE (
    if(isnan(temp_2m_c), NULL, temp_2m_c) AS temp_2m_c,
    if(isnan(precip_mm), NULL, precip_mm) AS precip_mm,
    if(isnan(solar_radiation_j_m2), NULL, solar_radiation_j_m2) AS solar_radiation_j_m2,
    if(isnan(wind_speed_10m), NULL, wind_speed_10m) AS wind_speed_10m
)
FROM asset_months
