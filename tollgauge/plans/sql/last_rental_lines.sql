-- Each customer's latest rental line, or two for a churner.
SELECT
    bill_id,
    customer_id,
    bill_month,
    plan_id,
    billed_amount,
    row_number() OVER (PARTITION BY customer_id ORDER BY bill_month DESC, bill_id DESC) AS recency
FROM $rental_lines
WHERE customer_id IS NOT NULL AND bill_month IS NOT NULL
QUALIFY recency <= if(customer_id IN (SELECT customer_id FROM dim_customer WHERE churn_flag), 2, 1)
