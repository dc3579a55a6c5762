-- All charges of each month and event type in order, from which percentiles can be read off.
SELECT
    date_trunc('month', usage_date)::DATE AS m,
    upper(trim(event_type, ' ')) AS event_type,
    list(expected_charge ORDER BY expected_charge) AS charges
FROM fact_usage
WHERE usage_date IS NOT NULL AND expected_charge IS NOT NULL
GROUP BY 1, 2
