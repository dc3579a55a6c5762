-- Each current customer in each calendar month from signup through churn.
SELECT *
FROM $current_customers
JOIN $calendar_months
    ON m >= date_trunc('month', signup_date)
    AND (churn_date IS NULL OR m <= date_trunc('month', churn_date))
