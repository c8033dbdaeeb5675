-- One row per field of an entry.
SELECT
    fetch_id,
    time_key,
    lower(field.key) AS name,
    field.value ->> '$' AS text,
    CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(text AS DOUBLE) END AS number
FROM generation_entries, json_each(fields) AS field
