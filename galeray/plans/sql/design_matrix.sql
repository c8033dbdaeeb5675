WITH entries AS (
    SELECT line_id, 0 AS block, feature, 0 AS position, (coalesce(value, median) - mean) / scale AS entry
    FROM extended_values JOIN numeric_preprocessing USING (feature)
    UNION ALL
    SELECT line_id, 1, feature, position, coalesce(value = category, is_fill)::DOUBLE
    FROM (SELECT * FROM asset_months UNPIVOT INCLUDE NULLS (value FOR feature IN (country, operational_status, technology)))
    JOIN category_encoding USING (feature)
)
SELECT line_id, stage, list(entry ORDER BY block, feature, position) AS features
FROM entries JOIN feature_table USING (line_id)
GROUP BY line_id, stage
