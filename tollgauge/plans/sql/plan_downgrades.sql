-- The rental lines on a cheaper plan than the line before.
SELECT
    bill_id,
    customer_id,
    bill_month,
    lag(plan_id) OVER history AS prev_plan_id,
    plan_id,
    lag(monthly_rental) OVER history AS prev_rental,
    monthly_rental
FROM $rental_lines
JOIN $current_plans USING (plan_id)
WHERE customer_id IS NOT NULL AND bill_month IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY bill_month, bill_id)
QUALIFY monthly_rental < prev_rental
