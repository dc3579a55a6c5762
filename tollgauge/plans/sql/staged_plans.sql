-- The table with its labels trimmed and in title case.
SELECT * REPLACE (
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(plan_name, ' '), ' ')],
        ' '
    ) AS plan_name,
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(plan_type, ' '), ' ')],
        ' '
    ) AS plan_type,
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(tier, ' '), ' ')],
        ' '
    ) AS tier
)
FROM dim_plan
