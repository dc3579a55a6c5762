-- The rows of both fact tables under common names, with their matches in each dimension.
SELECT
    *,
    (SELECT count(*) FROM dim_customer c WHERE c.customer_id = f.customer_id) AS customers,
    (SELECT count(*) FROM dim_plan p WHERE p.plan_id = f.plan_id) AS plans,
    (SELECT count(*) FROM dim_date d WHERE d.date = f.day) AS dates,
    (SELECT count(*) FROM dim_date d WHERE d.month_start = f.day) AS month_starts
FROM (
    SELECT 'fact_usage', usage_id, customer_id, plan_id, usage_date, expected_charge FROM fact_usage
    UNION ALL
    SELECT 'fact_billing', bill_id, customer_id, plan_id, bill_month, billed_amount
    FROM fact_billing
) AS f (fact_table, row_id, customer_id, plan_id, day, amount)
