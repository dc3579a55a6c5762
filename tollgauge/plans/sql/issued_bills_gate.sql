-- Each customer-month's money in usage, clean bills, final bills and ledger.
SELECT
    customer_id,
    date_trunc('month', bill_month)::DATE AS m,
    coalesce(sum(expected_charge), 0) AS usage_amt,
    coalesce(sum(clean) FILTER (upper(trim(charge_type, ' ')) = 'USAGE'), 0) AS clean_usage_amt,
    coalesce(sum(clean), 0) AS clean_amt,
    coalesce(sum(billed_amount), 0) AS final_amt,
    coalesce(sum(amount_impact), 0) AS ledger_amt,
    clean_usage_amt - usage_amt AS billing_gap,
    final_amt - clean_amt - ledger_amt AS unexplained_amt,
    abs(billing_gap) < 1 AND abs(unexplained_amt) < 1 AS passed
FROM (
    SELECT customer_id, usage_date AS bill_month, expected_charge FROM fact_usage
    UNION ALL BY NAME
    SELECT customer_id, bill_month, charge_type, billed_amount AS clean FROM fact_billing_clean
    UNION ALL BY NAME
    SELECT customer_id, bill_month, billed_amount FROM fact_billing
    UNION ALL BY NAME
    SELECT customer_id, bill_month, amount_impact FROM anomaly_ledger
)
GROUP BY customer_id, m
