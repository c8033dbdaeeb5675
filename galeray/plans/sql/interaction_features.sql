SELECT
    line_id, asset_id, date,
    temp_2m_c * (technology = 'offshore_wind')::INT AS temp_2m_c__x__tech_offshore_wind,
    precip_mm * (technology = 'offshore_wind')::INT AS precip_mm__x__tech_offshore_wind,
    solar_radiation_j_m2 * (technology = 'offshore_wind')::INT AS solar_radiation_j_m2__x__tech_offshore_wind,
    wind_speed_10m * (technology = 'offshore_wind')::INT AS wind_speed_10m__x__tech_offshore_wind,
    temp_2m_c * (technology = 'onshore_wind')::INT AS temp_2m_c__x__tech_onshore_wind,
    precip_mm * (technology = 'onshore_wind')::INT AS precip_mm__x__tech_onshore_wind,
    solar_radiation_j_m2 * (technology = 'onshore_wind')::INT AS solar_radiation_j_m2__x__tech_onshore_wind,
    wind_speed_10m * (technology = 'onshore_wind')::INT AS wind_speed_10m__x__tech_onshore_wind,
    temp_2m_c * (technology = 'solar')::INT AS temp_2m_c__x__tech_solar,
    precip_mm * (technology = 'solar')::INT AS precip_mm__x__tech_solar,
    solar_radiation_j_m2 * (technology = 'solar')::INT AS solar_radiation_j_m2__x__tech_solar,
    wind_speed_10m * (technology = 'solar')::INT AS wind_speed_10m__x__tech_solar,
    ln(1 + (solar_radiation_j_m2 + abs(solar_radiation_j_m2)) / 2) AS log_solar_radiation,
    wind_speed_10m ^ 2 AS wind_speed_sq,
    temp_2m_c ^ 2 AS temp_sq
FROM panel_values
