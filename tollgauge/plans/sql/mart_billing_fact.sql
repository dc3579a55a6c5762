-- Staged bill lines joined to all three dimensions.
SELECT
    bill_id, customer_key, plan_key, date_key AS bill_month_key, customer_id, bill_month,
    charge_type, billed_amount, bill_line_hash
FROM $staged_billing
JOIN dim_customer USING (customer_id)
JOIN $current_plans USING (plan_id)
JOIN $calendar_days ON date = bill_month
