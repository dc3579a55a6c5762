-- The exact part of the language-model scores, given the ids of the training texts as `training`.
WITH tokens AS (
    SELECT
        doc_id,
        unnest(list_append(
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ),
            ' end '
        )) AS token
    FROM documents
),
counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT
    doc_id,
    doc_id NOT IN (SELECT doc_id FROM training) AS held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id
