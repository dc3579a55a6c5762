-- The usage mart, joined back to its dimensions and grouped.
SELECT
    year,
    quarter,
    is_weekend,
    segment,
    tier,
    event_type,
    count(*) AS event_count,
    count(DISTINCT customer_key) AS customers,
    coalesce(sum(units), 0) AS total_units,
    coalesce(sum(expected_charge), 0) AS total_charge
FROM $mart_usage_fact
JOIN dim_date USING (date_key)
JOIN $staged_customers USING (customer_key)
JOIN $staged_plans USING (plan_key)
GROUP BY ALL
