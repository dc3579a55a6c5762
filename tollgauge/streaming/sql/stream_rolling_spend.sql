-- Each customer's events in the 90 days up to their latest.
SELECT
    customer_id,
    max(usage_date) AS last_usage_date,
    count(DISTINCT usage_date) AS usage_days,
    coalesce(sum(expected_charge), 0) AS rolling_90d_charge
FROM (
    FROM $distinct_events
    WHERE customer_id IS NOT NULL
    QUALIFY usage_date >= max(usage_date) OVER (PARTITION BY customer_id) - 89
)
GROUP BY customer_id
