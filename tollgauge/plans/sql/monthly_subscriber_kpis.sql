-- The contract months by month and segment, with their revenue.
SELECT
    m,
    segment,
    count(*) AS active_customers,
    count(*) FILTER (date_trunc('month', signup_date) = m) AS joined,
    count(*) FILTER (date_trunc('month', churn_date) = m) AS churned,
    churned / active_customers AS churn_rate,
    coalesce(sum(amount), 0) AS revenue,
    revenue / active_customers AS arpu
FROM $contract_months
LEFT JOIN (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS m, sum(billed_amount) AS amount
    FROM fact_billing
    GROUP BY ALL
) USING (customer_id, m)
GROUP BY m, segment
