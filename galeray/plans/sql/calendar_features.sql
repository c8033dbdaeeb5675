SELECT
    line_id, asset_id, date,
    year(date)::INT AS year_num,
    month(date)::INT AS month_num,
    quarter(date)::INT AS quarter_num,
    sin(2 * pi() * month_num / 12) AS month_sin,
    cos(2 * pi() * month_num / 12) AS month_cos,
    (month_num IN (12, 1, 2))::INT AS winter_flag,
    (month_num IN (6, 7, 8))::INT AS summer_flag,
    ((year_num - min(year(date)) OVER ()) * 12 + month_num)::INT AS time_index
FROM panel_values
