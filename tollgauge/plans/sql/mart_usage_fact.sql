-- Staged events joined to all three dimensions.
SELECT
    usage_id, customer_key, plan_key, date_key, customer_id, usage_date, event_type, units,
    expected_charge
FROM $staged_usage
JOIN dim_customer USING (customer_id)
JOIN $current_plans USING (plan_id)
JOIN $calendar_days ON date = usage_date
