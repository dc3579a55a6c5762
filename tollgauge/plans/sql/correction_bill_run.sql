-- A usage line that cancels the gap of each flagged month of a known customer.
SELECT
    (SELECT coalesce(max(bill_id), 0) FROM fact_billing)
        + row_number() OVER (ORDER BY customer_id, m) AS bill_id,
    customer_id,
    m AS bill_month,
    'USAGE' AS charge_type,
    base_plan_id AS plan_id,
    -gap AS billed_amount,
    sha1(concat_ws(
        '|',
        customer_id,
        m::VARCHAR,
        'USAGE',
        coalesce(base_plan_id, 'nan'),
        regexp_replace(billed_amount::VARCHAR, '(\.\d)0', '\1')
    )) AS bill_line_hash,
    leakage_category AS reason
FROM $two_sided_reconciliation
JOIN $current_customers USING (customer_id)
WHERE leakage_category <> 'CLEAN' AND m IN (SELECT month_start FROM dim_date) AND abs(gap) < 1e10
