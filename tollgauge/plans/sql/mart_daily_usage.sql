-- Charges per registration and day.
SELECT customer_key, customer_id, usage_date, sum(expected_charge) AS daily_charge
FROM dim_customer
JOIN fact_usage USING (customer_id)
GROUP BY ALL
