WITH names AS (
    SELECT DISTINCT
        feature,
        list_reduce(
            [
                feature, 'num__', 'cat__', 'remainder__', 'pipeline__', 'pipeline-1__', 'pipeline-2__',
                'columntransformer__', 'standardscaler__'
            ],
            lambda name, prefix: if(starts_with(lower(name), prefix), name[len(prefix) + 1:], name)
        ) AS bare_name,
        replace(replace(bare_name, '__x__', ' x '), '_x_', ' x ') AS normalized_name,
        lower(normalized_name) AS name
    FROM feature_scores
)
SELECT
    feature, bare_name, normalized_name,
    CASE
        WHEN contains(name, ' x ') THEN 'interaction'
        WHEN regexp_matches(name, 'tech_|technology') AND regexp_matches(name, 'solar_radiation|wind_speed|temp_2m')
            THEN 'interaction'
        WHEN regexp_matches(name, 'generation_per_mw|gen_roll|gen_lag|gen_trend') THEN 'autoregressive'
        WHEN contains(name, '_anomaly') THEN 'anomaly'
        WHEN regexp_matches(name, '_roll|_std') THEN 'rolling'
        WHEN contains(name, '_lag') THEN 'lagged'
        WHEN regexp_matches(name, 'month|quarter|winter|summer|time_index') OR name = 'year_num' THEN 'calendar'
        WHEN regexp_matches(name, 'technology|country|tech_') THEN 'interaction'
        WHEN regexp_matches(name, 'commissioning|longitude|latitude|remaining_asset|log_solar|log_wind|_sq|year')
            THEN 'asset_char'
        ELSE 'climate_raw'
    END AS category
FROM names
