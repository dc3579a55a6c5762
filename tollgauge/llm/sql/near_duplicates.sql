-- Every document with the smallest id that it reaches over pairs sharing 80% of their word pairs.
WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:-2]), unnest(words[2:])) AS shingle
    FROM texts
    WHERE len(words) > 1
    UNION ALL
    SELECT doc_id, words[1] FROM texts WHERE len(words) = 1
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT links.neighbour, reached.target FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    min(target) AS component_id,
    doc_id = component_id AS kept
FROM reached
LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
