-- Each bill line and join in which it has more than one partner.
SELECT
    bill_id,
    joined_on,
    customer_id,
    bill_month,
    billed_amount,
    count(*) AS match_count,
    billed_amount * (match_count - 1) AS excess_amt
FROM (
    SELECT bill_id, 'customer_id' AS joined_on
    FROM fact_billing JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT bill_id, 'plan_id' FROM fact_billing JOIN dim_plan USING (plan_id)
    UNION ALL
    SELECT bill_id, 'date' FROM fact_billing JOIN dim_date ON bill_month = date
    UNION ALL
    SELECT bill_id, 'month_start' FROM fact_billing JOIN dim_date ON bill_month = month_start
)
JOIN fact_billing USING (bill_id)
GROUP BY bill_id, joined_on, customer_id, bill_month, billed_amount
HAVING count(*) > 1
