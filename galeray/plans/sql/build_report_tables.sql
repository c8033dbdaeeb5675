SELECT table_name, if(row_count > 0, 'written', 'skipped') AS status, row_count
FROM (
    SELECT 'revenue_series' AS table_name, count(*) AS row_count FROM revenue_series
    UNION ALL
    SELECT 'headline_model_errors', count(*) FROM headline_model_errors WHERE scenario = 'main_all_assets'
    UNION ALL
    SELECT 'model_comparison', count(*) FROM model_comparison WHERE scenario = 'main_all_assets'
    UNION ALL
    SELECT 'top_features', count(*) FROM top_features WHERE scenario = 'main_all_assets'
    UNION ALL
    SELECT 'revenue_box_stats', count(*)
    FROM revenue_box_stats
    WHERE revenue_scenario = 'main_extended' AND fixed_share_assumption = 0.8
        AND model = 'ExtraTrees' AND stage = 'test'
)
