WITH pages AS (
    SELECT DISTINCT fetch_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS page FROM price_payloads
), lists AS (
    SELECT fetch_id, CASE WHEN json_type(page) = 'ARRAY' THEN page ELSE page -> '$.data' END AS records FROM pages
), column_lists AS (
    SELECT fetch_id, member.key AS name, member.value AS items
    FROM pages, json_each(page) AS member
    WHERE json_type(page) = 'OBJECT' AND json_type(page, '$.data') IS DISTINCT FROM 'ARRAY'
    WINDOW page AS (PARTITION BY fetch_id)
    QUALIFY bool_and(member.type = 'ARRAY') OVER page
        AND min(json_array_length(items)) OVER page = max(json_array_length(items)) OVER page
), fields AS (
    SELECT fetch_id, record.key AS place, field.key AS name, field.value ->> '$' AS text
    FROM lists, json_each(records) AS record, json_each(record.value) AS field
    WHERE json_type(records) = 'ARRAY'
    UNION ALL
    SELECT fetch_id, item.key, name, item.value ->> '$' FROM column_lists, json_each(items) AS item
), records AS (
    SELECT
        fetch_id,
        list([name, text] ORDER BY name) AS content,
        arg_min(text, list_position(
            ['startTime', 'settlementDate', 'settlementPeriodStart', 'timestamp', 'date'], name
        )) AS time_text,
        arg_min(text, list_position(
            ['marketIndexPrice', 'MarketIndexPrice', 'price', 'Price', 'midPrice'], name
        )) AS price_text
    FROM fields
    WHERE text IS NOT NULL
    GROUP BY fetch_id, place
), ticks AS (
    SELECT
        CASE WHEN regexp_matches(time_text, ':\d\d[+-]')
            THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            ELSE try_cast(time_text AS TIMESTAMP) END AS tick_time,
        CASE WHEN regexp_full_match(price_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(price_text AS DOUBLE) END AS price,
        min(fetch_id) AS first_fetch_id
    FROM records
    GROUP BY content, time_text, price_text
)
SELECT * FROM ticks WHERE tick_time IS NOT NULL AND price IS NOT NULL
