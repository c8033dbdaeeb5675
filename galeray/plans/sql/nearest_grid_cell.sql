WITH routed AS (
    SELECT asset_id, if(technology ILIKE '%offshore%', 'ERA5', 'ERA5-Land') AS source_dataset, latitude, longitude
    FROM register_assets
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), axes AS (
    SELECT source_dataset, list(DISTINCT latitude) AS lats, list(DISTINCT longitude) AS lons
    FROM grid_cell_validity
    GROUP BY source_dataset
), sites AS (
    SELECT *, if(longitude < 0 AND list_max(lons) > 180, longitude - 360 * floor(longitude / 360), longitude) AS search_lon
    FROM routed LEFT JOIN axes USING (source_dataset)
)
SELECT
    asset_id, source_dataset, latitude, search_lon,
    list_min([[abs(lat - latitude), -lat, lat] FOR lat IN lats])[3] AS grid_lat,
    list_min([[abs(lon - search_lon), lon] FOR lon IN lons])[2] AS grid_lon
FROM sites
