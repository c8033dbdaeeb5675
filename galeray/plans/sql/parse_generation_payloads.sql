SELECT
    e.fetch_id,
    e.time_key,
    trim(d.asset_id, E' \t\r\n') AS asset_id,
    d.year,
    date_trunc('month', try_cast(regexp_extract(e.time_key, '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS date,
    f.number AS mean_power
FROM generation_entries e
JOIN generation_documents d ON d.fetch_id = e.fetch_id
JOIN check_generation_payloads c ON c.fetch_id = e.fetch_id
LEFT JOIN generation_fields f ON f.fetch_id = e.fetch_id AND f.time_key = e.time_key AND f.name = c.output_field
WHERE c.status = 'ok' AND date IS NOT NULL
