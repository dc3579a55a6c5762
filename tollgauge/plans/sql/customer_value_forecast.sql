-- Each remaining customer's expected months within two years, and what they would pay in them.
WITH months AS (
    SELECT
        *,
        date_diff('month', signup_date, m) AS tenure,
        coalesce(date_trunc('month', churn_date) = m, false)::INT AS leaves
    FROM $contract_months
),
remaining AS (
    SELECT customer_id, segment, tenure AS last_tenure
    FROM months
    WHERE m = (SELECT max(month_start) FROM dim_date) AND leaves = 0
),
curves AS (
    SELECT
        customer_id,
        product(1 - coalesce(hazard, usual)) OVER (PARTITION BY customer_id ORDER BY k) AS lasting
    FROM (SELECT *, unnest(range(1, 25)) AS k FROM remaining)
    JOIN (SELECT segment AS whole, avg(leaves) AS usual FROM months GROUP BY ALL)
        ON whole IS NOT DISTINCT FROM segment
    LEFT JOIN (SELECT segment AS own, tenure, avg(leaves) AS hazard FROM months GROUP BY ALL)
        ON own IS NOT DISTINCT FROM segment AND tenure = last_tenure + k
),
revenue AS (
    SELECT customer_id, coalesce(sum(billed_amount), 0) / count(DISTINCT m) AS monthly_revenue
    FROM months
    LEFT JOIN (
        SELECT customer_id, date_trunc('month', bill_month)::DATE AS m, billed_amount
        FROM fact_billing
    ) USING (customer_id, m)
    GROUP BY customer_id
)
SELECT *, monthly_revenue * expected_months AS expected_value
FROM remaining
JOIN (SELECT customer_id, sum(lasting) AS expected_months FROM curves GROUP BY ALL) USING (customer_id)
JOIN revenue USING (customer_id)
