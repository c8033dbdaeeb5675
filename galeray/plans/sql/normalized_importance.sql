WITH weights AS (
    SELECT *
    FROM feature_scores UNPIVOT (weight FOR source_column IN (importance, abs_coefficient, coefficient))
    WHERE NOT isnan(weight)
    QUALIFY 1 = rank() OVER (
        PARTITION BY scenario, model
        ORDER BY list_position(['importance', 'abs_coefficient', 'coefficient'], source_column)
    )
)
SELECT
    scenario, model, feature, source_column,
    coalesce(abs(weight) / nullif(sum(abs(weight)) OVER (PARTITION BY scenario, model), 0), 0) AS share
FROM weights
