-- The rental lines with a finding, each with the first that applies.
SELECT
    bill_id,
    customer_id,
    bill_month,
    plan_id,
    billed_amount,
    monthly_rental AS list_rental,
    CASE
        WHEN customer_key IS NULL THEN 'UNKNOWN_CUSTOMER'
        WHEN bill_month IS NULL THEN 'UNDATED'
        WHEN m < date_trunc('month', signup_date) THEN 'BEFORE_SIGNUP'
        WHEN m > date_trunc('month', churn_date) THEN 'AFTER_CHURN'
        WHEN plan_key IS NULL THEN 'UNKNOWN_PLAN'
        WHEN billed_amount IS DISTINCT FROM monthly_rental THEN 'WRONG_PRICE'
    END AS finding
FROM $rental_lines
LEFT JOIN $current_customers USING (customer_id)
LEFT JOIN $current_plans USING (plan_id)
WHERE finding IS NOT NULL
