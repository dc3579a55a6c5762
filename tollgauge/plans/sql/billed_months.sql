-- All that each customer was billed in each month.
SELECT
    customer_id,
    date_trunc('month', bill_month)::DATE AS m,
    coalesce(sum(billed_amount), 0) AS billed_amt
FROM fact_billing
WHERE customer_id IS NOT NULL AND bill_month IS NOT NULL
GROUP BY customer_id, m
