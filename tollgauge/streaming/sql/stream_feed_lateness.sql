-- Each delivered record once, by day of receipt and sender.
SELECT
    received_at::DATE AS received_date,
    switch_name,
    count(*) AS record_count,
    count(*) FILTER (day IS NULL) AS bad_time_count,
    count(*) FILTER (day IS NOT NULL AND delay_us > 86400000000) AS late_count,
    count(*) FILTER (day IS NOT NULL AND delay_us < 0) AS early_count,
    count(*) FILTER (customer_key IS NULL OR plan_key IS NULL) AS orphan_count
FROM (
    SELECT DISTINCT ON (record_id) *, epoch_us(received_at) - usage_date::HUGEINT * 1000 AS delay_us
    FROM $converted_records
)
LEFT JOIN $current_customers USING (customer_id)
LEFT JOIN $current_plans USING (plan_id)
GROUP BY ALL
