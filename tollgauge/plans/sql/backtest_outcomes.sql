-- The customers at risk on the backtest's cutoff, and whether they left in the next quarter.
SELECT customer_key, coalesce(churn_date < '2023-07-01', false) AS churned_next
FROM dim_customer
WHERE signup_date < '2023-04-01' AND (churn_date IS NULL OR churn_date >= '2023-04-01')
