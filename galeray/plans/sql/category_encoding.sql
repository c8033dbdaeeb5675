SELECT
    feature, category,
    count(*) AS train_rows,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_fill,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS position
FROM asset_months UNPIVOT (category FOR feature IN (country, operational_status, technology))
WHERE year(date) <= 2022
GROUP BY feature, category
