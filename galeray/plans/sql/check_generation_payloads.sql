WITH names AS (
    SELECT
        fetch_id,
        name,
        list_position(['electricity', 'output', 'power', 'generation'], name) AS preference,
        count(text) > 0 AND count(text) = count(number) AND name NOT IN ('time', 'date', 'local_time') AS is_numeric
    FROM generation_fields
    GROUP BY fetch_id, name
), chosen AS (
    SELECT
        fetch_id,
        coalesce(
            arg_min(name, preference),
            CASE WHEN count_if(is_numeric) = 1 THEN min(name) FILTER (is_numeric) END
        ) AS output_field
    FROM names
    GROUP BY fetch_id
), sizes AS (
    SELECT fetch_id, count(*) AS size FROM generation_entries GROUP BY fetch_id
)
SELECT
    fetch_id,
    CASE
        WHEN document IS NULL THEN 'unreadable'
        WHEN size IS NULL THEN 'no_data'
        WHEN output_field IS NULL THEN 'no_output_field'
        ELSE 'ok'
    END AS status,
    output_field,
    coalesce(size, 0)::INT AS entries
FROM generation_documents LEFT JOIN sizes USING (fetch_id) LEFT JOIN chosen USING (fetch_id)
