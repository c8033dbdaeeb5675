SELECT
    valid_time, latitude, longitude,
    if(isnan(t2m), NULL, t2m) AS t2m,
    if(isnan(mean_total_precipitation), NULL, mean_total_precipitation) AS tp,
    if(isnan(surface_solar_radiation_downwards), NULL, surface_solar_radiation_downwards) AS ssrd,
    if(isnan(u10), NULL, u10) AS u10,
    if(isnan(v10), NULL, v10) AS v10
FROM (SELECT * RENAME (lat AS latitude, lon AS longitude) FROM general_grid_instant)
FULL JOIN general_grid_accum USING (valid_time, latitude, longitude)
