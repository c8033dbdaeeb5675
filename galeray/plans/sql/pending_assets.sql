SELECT asset_id, technology, latitude, longitude, capacity_mw
FROM load_generation_assets
WHERE asset_id NOT IN (SELECT trim(asset_id, E' \t\r\n') FROM generation_progress)
