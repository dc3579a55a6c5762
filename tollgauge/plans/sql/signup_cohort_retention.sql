-- Each cohort's members in each month from their signup on.
WITH members AS (
    SELECT
        cohort.m AS cohort_month,
        datediff('month', cohort.m, later.m) AS age_months,
        churn_date IS NULL OR churn_date > last_day(later.m) AS stays,
        (
            SELECT sum(billed_amount)
            FROM fact_billing line
            WHERE line.customer_id = c.customer_id
                AND bill_month BETWEEN cohort.m AND last_day(later.m)
        ) AS paid
    FROM $current_customers AS c
    JOIN $calendar_months AS cohort ON cohort.m = date_trunc('month', signup_date)
    JOIN $calendar_months AS later ON later.m >= cohort.m
)
SELECT
    cohort_month,
    age_months,
    count(*) AS cohort_size,
    count(*) FILTER (stays) AS retained,
    retained / cohort_size AS retention_rate,
    coalesce(sum(paid), 0) AS cumulative_revenue
FROM members
GROUP BY cohort_month, age_months
