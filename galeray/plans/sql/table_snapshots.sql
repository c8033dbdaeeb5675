SELECT
    'generation_progress' AS table_name, count(*) AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE generation_progress)) AS column_count,
    min(date) AS date_min, max(date) AS date_max, count(DISTINCT asset_id) AS assets
FROM generation_progress
UNION ALL
SELECT
    'asset_months' AS table_name, count(*) AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE asset_months)) AS column_count,
    min(date) AS date_min, max(date) AS date_max, count(DISTINCT asset_id) AS assets
FROM asset_months
UNION ALL
SELECT
    'forecasts' AS table_name, count(*) AS row_count,
    (SELECT count(*)::INT FROM (DESCRIBE forecasts)) AS column_count,
    min(date) AS date_min, max(date) AS date_max, count(DISTINCT asset_id) AS assets
FROM forecasts
