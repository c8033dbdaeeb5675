SELECT
    asset_id, asset_name, technology, latitude, longitude, capacity_mw,
    CASE WHEN regexp_full_match(stake, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(stake AS DOUBLE) / 100 ELSE 1 END AS ownership_fraction
FROM (SELECT *, replace(ownership_pct, '%', '') AS stake FROM register_assets)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND capacity_mw IS NOT NULL
    AND technology IN ('solar', 'onshore_wind', 'offshore_wind')
