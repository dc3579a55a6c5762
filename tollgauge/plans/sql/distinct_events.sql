-- Each usage event once, with its month and its comparable type.
SELECT DISTINCT
    *,
    date_trunc('month', usage_date)::DATE AS m,
    upper(trim(event_type, ' ')) AS kind
FROM fact_usage
