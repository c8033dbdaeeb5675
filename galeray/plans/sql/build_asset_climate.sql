SELECT a.asset_id, g.* EXCLUDE (source_dataset, latitude, longitude), a.* EXCLUDE (asset_id)
FROM nearest_valid_cell a
JOIN grid_weather g
    ON g.source_dataset = a.source_dataset AND g.latitude = a.selected_grid_lat AND g.longitude = a.selected_grid_lon
WHERE year(g.valid_time) BETWEEN 2018 AND 2024
