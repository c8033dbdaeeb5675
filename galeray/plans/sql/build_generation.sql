SELECT
    fetch_id, time_key, asset_id, date,
    mean_power * 24 * day(last_day(date)) / 1000 AS generation_mwh_per_mw,
    asset_name, technology, latitude, longitude, capacity_mw, ownership_fraction,
    generation_mwh_per_mw * capacity_mw AS generation_mwh_est,
    generation_mwh_est * ownership_fraction AS generation_mwh_est_owned
FROM parse_generation_payloads JOIN load_generation_assets USING (asset_id)
WHERE year(date) BETWEEN 2018 AND 2024 AND fetch_id IN (
    SELECT max(fetch_id)
    FROM generation_documents JOIN check_generation_payloads USING (fetch_id)
    WHERE status = 'ok'
    GROUP BY trim(asset_id, E' \t\r\n'), year
)
