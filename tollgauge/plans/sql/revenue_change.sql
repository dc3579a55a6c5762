-- Monthly mart revenue, beside that of the customer's latest earlier month.
WITH months AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS m, sum(billed_amount) AS revenue
    FROM $mart_billing_fact
    GROUP BY ALL
)
SELECT
    months.customer_id,
    months.m AS bill_month,
    months.revenue,
    earlier.revenue AS prev_revenue,
    months.revenue - earlier.revenue AS mom_delta
FROM months
ASOF LEFT JOIN months earlier ON earlier.customer_id = months.customer_id AND earlier.m < months.m
