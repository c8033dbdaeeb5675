SELECT *
FROM build_model_panel
WHERE capacity_mw > 0 AND pre_operational_flag = 0
    AND generation_per_mw + generation_mwh_est_owned + power_price_gbp_mwh IS NOT NULL
    AND temp_2m_c + precip_mm + solar_radiation_j_m2 + wind_speed_10m IS NOT NULL
