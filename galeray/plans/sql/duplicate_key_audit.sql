SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    count(*) AS key_count,
    sum(copies - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (copies > 1) AS repeated_keys
FROM (
    SELECT 'assets' AS table_name, line_count AS copies FROM register_assets
    UNION ALL SELECT 'climate', count(*) FROM build_asset_climate GROUP BY asset_id, date
    UNION ALL SELECT 'generation', count(*) FROM build_generation GROUP BY asset_id, date
    UNION ALL SELECT 'prices', count(*) FROM build_monthly_prices GROUP BY date
)
GROUP BY table_name
