-- Each language's 2,000 strongest phrases of two to five words that occur 100 times or more.
WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )),
            '[^\x20\x09]+'
        ) AS words
    FROM documents
),
counts AS (
    SELECT lang, words[start + 1:start + width] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(len(words))) AS start FROM pieces), range(1, 6) AS widths (width)
    WHERE start + width <= len(words)
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (FROM counts WHERE len(words) > 1 AND f >= 100),
held AS (
    SELECT lang, words[start + 1:start + width] AS inside, f AS longer
    FROM candidates, range(4) AS starts (start), range(2, 5) AS widths (width)
    WHERE width < len(words) AND start + width <= len(words)
),
cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM candidates
    WHERE NOT EXISTS (FROM held WHERE held.lang = candidates.lang AND inside = words AND longer >= f)
),
scored AS (
    SELECT
        cuts.lang,
        array_to_string(cuts.words, ' ') AS phrase,
        a,
        first_part.f AS l,
        rest.f AS r,
        n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts AS first_part ON first_part.lang = cuts.lang AND first_part.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
