WITH cells AS (
    SELECT line_id, column_name, trim(replace(cell, '%', ''), E' \t\r\n') AS rest
    FROM asset_register UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        asset_id, asset_name, technology, country, latitude, longitude, capacity_mw,
        ownership_pct, operational_status, start_of_operations, portfolio_capacity_pct
    ))
    QUALIFY bool_or(contains(cell, '%')) OVER (PARTITION BY column_name)
)
SELECT
    line_id,
    column_name,
    CASE WHEN regexp_full_match(rest, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(rest AS DOUBLE) / 100 END AS fraction,
    CASE
        WHEN fraction IS NOT NULL THEN 'ok'
        WHEN rest IS NULL OR lower(rest) IN ('', 'nan') THEN 'missing'
        ELSE 'invalid'
    END AS status
FROM cells
