-- A rental line for each customer-month with usage, and a usage line where any is owed.
WITH due AS (
    SELECT
        customer_id,
        date_trunc('month', usage_date)::DATE AS bill_month,
        base_plan_id,
        sum(expected_charge) AS owed
    FROM fact_usage
    LEFT JOIN $current_customers USING (customer_id)
    WHERE customer_id IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY ALL
),
lines (customer_id, bill_month, charge_type, plan_id, billed_amount) AS (
    SELECT customer_id, bill_month, 'RENTAL', plan_id, monthly_rental
    FROM due
    LEFT JOIN $current_plans ON plan_id = base_plan_id
    UNION ALL
    SELECT customer_id, bill_month, 'USAGE', base_plan_id, owed FROM due WHERE owed > 0
)
SELECT
    row_number() OVER (ORDER BY charge_type, customer_id, bill_month) AS bill_id,
    *,
    sha1(concat_ws(
        '|',
        customer_id,
        bill_month,
        charge_type,
        coalesce(plan_id, 'nan'),
        coalesce(regexp_replace(billed_amount::VARCHAR, '(\.\d)0', '\1'), 'nan')
    )) AS bill_line_hash
FROM lines
