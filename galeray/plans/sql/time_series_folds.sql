WITH months AS (
    SELECT
        scenario, date,
        count(*) AS size,
        row_number() OVER (PARTITION BY scenario ORDER BY date) - 1 AS number,
        count(*) OVER (PARTITION BY scenario) AS n
    FROM scenario_rows
    WHERE stage <> 'test'
    GROUP BY scenario, date
), folds AS (
    SELECT *, number < n - (4 - fold) * (n // 5) AS trains
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM months)
    WHERE n >= 6 AND number < n - (3 - fold) * (n // 5)
)
SELECT
    scenario, fold,
    max(date) FILTER (trains) AS train_end,
    min(date) FILTER (NOT trains) AS valid_start,
    max(date) AS valid_end,
    sum(size) FILTER (trains)::BIGINT AS train_rows,
    sum(size) FILTER (NOT trains)::BIGINT AS valid_rows
FROM folds
GROUP BY scenario, fold
