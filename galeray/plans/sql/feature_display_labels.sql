WITH found AS (
    SELECT s.feature, first(l.label ORDER BY attempt, l.feature <> spelling, l.label) AS listed
    FROM (
        SELECT feature, unnest([feature, bare_name, normalized_name]) AS spelling, unnest([1, 2, 3]) AS attempt
        FROM feature_categories
    ) s
    JOIN feature_labels l ON lower(l.feature) = lower(spelling)
    GROUP BY s.feature
), parts AS (
    SELECT
        feature,
        CASE
            WHEN regexp_matches(bare_name, '^(technology|country)_')
                THEN replace(regexp_replace(bare_name, '_', ': '), '_', ' ')
            ELSE trim(regexp_replace(
                replace(replace(normalized_name, '__', ' '), '_', ' '), '^(num )?(cat )?(remainder )?', '', 'i'
            ))
        END AS words
    FROM feature_categories
)
SELECT
    feature,
    coalesce(listed, array_to_string([
        if(regexp_matches(words[i], '\pL'), lower(words[i + 1]), upper(words[i + 1])) FOR i IN range(len(words))
    ], '')) AS label,
    listed IS NOT NULL AS matched
FROM parts LEFT JOIN found USING (feature)
