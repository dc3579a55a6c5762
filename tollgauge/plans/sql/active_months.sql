-- Each registration in each calendar month from signup through churn.
SELECT customer_key, customer_id, m AS month_start, base_plan_id, segment
FROM dim_customer
JOIN $calendar_months
    ON m >= date_trunc('month', signup_date)
    AND (churn_date IS NULL OR m <= date_trunc('month', churn_date))
