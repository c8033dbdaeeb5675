SELECT
    line_id, asset_id, date,
    lag(generation_per_mw, 1) OVER series AS generation_per_mw_lag1,
    lag(generation_per_mw, 3) OVER series AS generation_per_mw_lag3,
    lag(generation_per_mw, 6) OVER series AS generation_per_mw_lag6,
    lag(generation_per_mw, 12) OVER series AS generation_per_mw_lag12,
    if(count(generation_per_mw) OVER last3 >= 2, avg(generation_per_mw) OVER last3, NULL)
        AS generation_per_mw_roll3_mean,
    if(count(generation_per_mw) OVER last6 >= 3, avg(generation_per_mw) OVER last6, NULL)
        AS generation_per_mw_roll6_mean
FROM panel_values
WINDOW
    series AS (PARTITION BY asset_id ORDER BY date, line_id),
    last3 AS (PARTITION BY asset_id ORDER BY date, line_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last6 AS (PARTITION BY asset_id ORDER BY date, line_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
