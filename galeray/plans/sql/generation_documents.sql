-- Each fetch once, with its payload if that is a complete JSON object.
SELECT DISTINCT
    fetch_id, asset_id, year,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
FROM generation_payloads
