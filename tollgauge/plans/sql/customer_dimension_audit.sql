-- Each registration once for each thing that is wrong with it.
SELECT customer_key, customer_id, 'MISSING_ID' AS finding
FROM dim_customer
WHERE customer_id IS NULL
UNION ALL
SELECT customer_key, customer_id, 'REPEATED_ID'
FROM dim_customer
QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1
UNION ALL
SELECT customer_key, customer_id, 'UNKNOWN_PLAN'
FROM dim_customer
ANTI JOIN dim_plan ON plan_id = base_plan_id
UNION ALL
SELECT customer_key, customer_id, 'MISSING_SIGNUP'
FROM dim_customer
WHERE signup_date IS NULL
UNION ALL
SELECT customer_key, customer_id, 'CHURN_BEFORE_SIGNUP'
FROM dim_customer
WHERE churn_date < signup_date
UNION ALL
SELECT customer_key, customer_id, 'CHURN_FLAG_MISMATCH'
FROM dim_customer
WHERE churn_flag IS DISTINCT FROM (churn_date IS NOT NULL)
UNION ALL
SELECT customer_key, customer_id, 'WRONG_TENURE'
FROM dim_customer
WHERE signup_date IS NOT NULL
    AND datediff('month', signup_date, coalesce(churn_date, '2023-07-01'))
        IS DISTINCT FROM tenure_months
