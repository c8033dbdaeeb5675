SELECT * REPLACE (
    nullif(asset_id, '') AS asset_id,
    nullif(country, '') AS country,
    nullif(operational_status, '') AS operational_status
)
FROM panel_values
