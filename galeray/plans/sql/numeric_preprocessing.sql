WITH training AS (
    SELECT * FROM extended_values WHERE stage = 'train'
), medians AS (
    SELECT feature, median(value) AS median FROM training GROUP BY feature HAVING count(value) > 0
)
SELECT
    feature,
    count(*) - count(value) AS missing,
    median,
    avg(coalesce(value, median)) AS mean,
    if(min(value) = max(value), 1, stddev_pop(coalesce(value, median))) AS scale
FROM training JOIN medians USING (feature)
GROUP BY feature, median
