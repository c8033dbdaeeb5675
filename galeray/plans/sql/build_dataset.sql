SELECT 'assets' AS table_name, count(*) AS row_count, count(*) AS assets, NULL::DATE AS date_min, NULL::DATE AS date_max
FROM nearest_grid_cell
UNION ALL
SELECT 'climate_asset_monthly', count(*), count(DISTINCT asset_id), min(date), max(date) FROM build_asset_climate
UNION ALL
SELECT 'generation_monthly', count(*), count(DISTINCT asset_id), min(date), max(date) FROM build_generation
UNION ALL
SELECT 'prices_monthly', count(*), NULL, min(date), max(date) FROM build_monthly_prices
UNION ALL
SELECT 'model_panel', count(*), count(DISTINCT asset_id), min(date), max(date) FROM build_model_panel
UNION ALL
SELECT 'model_panel_clean', count(*), count(DISTINCT asset_id), min(date), max(date) FROM clean_model_panel
