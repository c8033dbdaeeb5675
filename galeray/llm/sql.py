"""DuckDB SQL reference implementations of selected queries, for validating results on small datasets."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BYTE_BALANCED_SHARDS_SQL = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
"""
