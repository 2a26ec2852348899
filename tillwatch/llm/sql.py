"""Equivalent DuckDB statements for the queries that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, array_to_string(list(word) OVER ahead, ' ') AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), meetings AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM meetings JOIN sized a ON a.row_no = one JOIN sized b ON b.row_no = other
    WHERE a.doc_id <> b.doc_id AND 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
), smaller AS (
    SELECT doc_id, min(other_id) AS smallest FROM reached WHERE other_id < doc_id GROUP BY doc_id
)
SELECT doc_id, n_shingles, coalesce(smallest, doc_id) AS component_id, smallest IS NULL AS kept
FROM sized LEFT JOIN smaller USING (doc_id)
"""
