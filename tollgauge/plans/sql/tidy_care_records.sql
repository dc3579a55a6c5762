-- The care records that have an id and a time, with their labels trimmed and in title case.
SELECT * REPLACE (
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(region, ' '), ' ')],
        ' '
    ) AS region,
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(segment, ' '), ' ')],
        ' '
    ) AS segment
)
FROM customer_feed
WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
