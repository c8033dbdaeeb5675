SELECT asset_id, date, temp_2m_c, precip_mm, solar_radiation_j_m2, wind_speed_10m, source_rows
FROM monthly_asset_climate
WHERE source_dataset = 'ERA5-Land'
