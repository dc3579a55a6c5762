-- Every document with the benchmark items of which it holds 80% of the five-word shingles, or of a
-- shorter item all words in a row.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
placed AS (
    SELECT doc_id, item_id, len(words) AS length, unnest(words) AS word, unnest(range(length)) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        item_id,
        concat_ws(
            ' ', word, lead(word) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run,
            lead(word, 4) OVER run
        ) AS shingle
    FROM placed
    WINDOW run AS (PARTITION BY doc_id, item_id ORDER BY place)
    QUALIFY place <= length - 5
),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles
    WHERE item_id IS NOT NULL
),
found AS (
    SELECT doc_id, items.item_id, count(*) / size AS share
    FROM items
    JOIN shingles USING (shingle)
    GROUP BY doc_id, items.item_id, size
    HAVING 100 * count(*) >= 80 * size
    UNION ALL
    SELECT texts.doc_id, short.item_id, 1
    FROM (FROM texts WHERE item_id IS NOT NULL AND len(words) BETWEEN 1 AND 4) AS short
    JOIN texts ON contains(
        ' ' || array_to_string(texts.words, ' ') || ' ', ' ' || array_to_string(short.words, ' ') || ' '
    )
)
SELECT
    doc_id,
    count(item_id) > 0 AS contaminated,
    count(item_id) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS item_id,
    coalesce(max(share), 0) AS containment
FROM documents
LEFT JOIN found USING (doc_id)
GROUP BY doc_id
