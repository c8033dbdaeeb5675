WITH sizes AS (
    SELECT
        scenario, feature_spec, subset,
        count(*) FILTER (stage = 'train') AS train_rows,
        count(*) FILTER (stage = 'validation') AS valid_rows,
        count(*) FILTER (stage = 'test') AS test_rows,
        count(DISTINCT asset_id) FILTER (stage = 'train') AS train_assets,
        count(DISTINCT asset_id) FILTER (stage = 'validation') AS valid_assets,
        count(DISTINCT asset_id) FILTER (stage = 'test') AS test_assets,
        CASE
            WHEN least(train_rows, valid_rows, test_rows) = 0 THEN 'empty split'
            WHEN train_rows < 24 OR least(valid_rows, test_rows) < 6 THEN 'too few rows'
        END AS reason
    FROM scenario_rows
    GROUP BY scenario, feature_spec, subset
)
SELECT * EXCLUDE (reason), if(reason IS NULL, 'ok', 'skipped') AS status, reason FROM sizes
