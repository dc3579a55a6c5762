-- Each source's distance to the other sources of its language, and its 200 most overused terms.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
),
uses AS (
    SELECT
        doc_id,
        lang,
        source,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
    FROM texts
),
kept AS (
    SELECT lang, term, count(*) AS overall
    FROM uses
    GROUP BY ALL
    HAVING count(DISTINCT doc_id) >= 3
),
counts AS (
    SELECT lang, source, term, overall, coalesce(own, 0) AS own
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own FROM uses GROUP BY ALL)
        USING (lang, source, term)
),
shares AS (
    SELECT
        *,
        1 + 1000000000::HUGEINT * (own + 1) // sum(own + 1) OVER of_source AS p,
        1 + 1000000000::HUGEINT * (overall + 1) // sum(overall + 1) OVER of_source AS q
    FROM counts
    WINDOW of_source AS (PARTITION BY lang, source)
),
sums AS (
    SELECT
        lang,
        one.source,
        other.source AS item,
        sum((one.p - other.p) * (one.p - other.p) // other.p) AS value
    FROM shares AS one
    JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN (SELECT DISTINCT lang, source AS item FROM texts) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE own > 0 AND p > q
)
SELECT
    * REPLACE (value::BIGINT AS value),
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
