SELECT
    * REPLACE (
        trim(asset_id, E' \t\r\n') AS asset_id,
        if(isnan(generation_mwh_per_mw), NULL, generation_mwh_per_mw) AS generation_mwh_per_mw,
        if(isnan(generation_mwh_est), NULL, generation_mwh_est) AS generation_mwh_est,
        if(isnan(generation_mwh_est_owned), NULL, generation_mwh_est_owned) AS generation_mwh_est_owned
    ),
    'checkpoint' AS origin
FROM generation_progress
WHERE year(date) BETWEEN 2018 AND 2024
UNION ALL BY NAME
SELECT * EXCLUDE (fetch_id, time_key), 'loaded' AS origin
FROM build_generation SEMI JOIN pending_assets USING (asset_id)
