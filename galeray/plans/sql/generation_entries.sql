-- One row per time key of a payload.
SELECT fetch_id, entry.key AS time_key, entry.value AS fields
FROM generation_documents, json_each(document, '$.data') AS entry
WHERE json_type(document, '$.data') = 'OBJECT'
