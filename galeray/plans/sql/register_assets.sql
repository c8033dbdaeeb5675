WITH lines AS (
    SELECT * REPLACE (
        trim(asset_id, E' \t\r\n') AS asset_id,
        trim(start_of_operations, E' \t\r\n') AS start_of_operations
    )
    FROM asset_register
)
SELECT
    asset_id,
    line_id,
    count(*) OVER (PARTITION BY asset_id) AS line_count,
    asset_name,
    technology,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(longitude AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(capacity_mw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(capacity_mw AS DOUBLE) END AS capacity_mw,
    country,
    ownership_pct,
    operational_status,
    CASE WHEN regexp_full_match(start_of_operations, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(start_of_operations, '%d/%m/%Y')::DATE END AS start_of_operations,
    commissioning_year,
    portfolio_capacity_pct,
    remaining_asset_life_years
FROM lines
WHERE asset_id <> ''
QUALIFY line_id = min(line_id) OVER (PARTITION BY asset_id)
