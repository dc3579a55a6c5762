-- The table with its labels trimmed and in title case.
SELECT * REPLACE (
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(charge_type, ' '), ' ')],
        ' '
    ) AS charge_type
)
FROM fact_billing
