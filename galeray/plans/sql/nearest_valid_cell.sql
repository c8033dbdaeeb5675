WITH cells AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY source_dataset ORDER BY latitude) AS i,
        dense_rank() OVER (PARTITION BY source_dataset ORDER BY longitude) AS j
    FROM grid_cell_validity
), sites AS (
    SELECT *
    FROM nearest_grid_cell
    JOIN (SELECT DISTINCT source_dataset, latitude AS grid_lat, i FROM cells) USING (source_dataset, grid_lat)
    JOIN (SELECT DISTINCT source_dataset, longitude AS grid_lon, j FROM cells) USING (source_dataset, grid_lon)
), best AS (
    SELECT s.asset_id, c.latitude AS best_lat, c.longitude AS best_lon, greatest(abs(c.i - s.i), abs(c.j - s.j)) AS ring
    FROM sites s JOIN cells c ON c.source_dataset = s.source_dataset AND c.is_valid
    WHERE ring <= if(s.source_dataset = 'ERA5', 0, 4)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.asset_id
        ORDER BY ring, (c.latitude - s.latitude) ^ 2 + (c.longitude - s.search_lon) ^ 2, c.latitude DESC, c.longitude
    )
)
SELECT
    asset_id,
    source_dataset,
    coalesce(best_lat, grid_lat) AS selected_grid_lat,
    coalesce(best_lon, grid_lon) AS selected_grid_lon,
    CASE
        WHEN source_dataset = 'ERA5' THEN if(ring = 0, 'nearest_era5', 'nearest_era5_all_nan')
        WHEN ring = 0 THEN 'nearest_era5_land'
        ELSE coalesce('fallback_valid_cell_r' || ring, 'all_candidate_cells_nan')
    END AS extraction_note
FROM nearest_grid_cell LEFT JOIN best USING (asset_id)
