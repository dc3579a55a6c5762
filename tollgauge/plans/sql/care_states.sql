-- Customer-care records in the customer dimension's terms.
SELECT
    record_id,
    updated_at,
    customer_id,
    region,
    segment,
    signup_at::DATE AS signup_date,
    base_plan_id,
    datediff('month', signup_at::DATE, coalesce(churn_at::DATE, '2023-07-01')) AS tenure_months,
    churn_at IS NOT NULL AS churn_flag,
    churn_at::DATE AS churn_date,
    complaint_count
FROM customer_feed
