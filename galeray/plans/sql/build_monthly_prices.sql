SELECT date_trunc('month', tick_time)::DATE AS date, avg(price) AS power_price_gbp_mwh, count(*) AS ticks
FROM parse_price_ticks
WHERE year(tick_time) BETWEEN 2018 AND 2024
GROUP BY ALL
