SELECT
    a.extraction_note,
    count(DISTINCT asset_id) AS assets,
    count(c.valid_time) AS row_count,
    a.extraction_note IN ('nearest_era5_all_nan', 'all_candidate_cells_nan') AS unresolved
FROM nearest_valid_cell a LEFT JOIN build_asset_climate c USING (asset_id)
GROUP BY a.extraction_note
