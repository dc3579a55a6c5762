-- The bill lines and ledger entries that are dated off the first.
SELECT *, date_trunc('month', old_bill_month)::DATE AS bill_month
FROM (
    SELECT 'fact_billing', bill_id, bill_month FROM fact_billing
    UNION ALL
    SELECT 'anomaly_ledger', ledger_id, bill_month FROM anomaly_ledger
) AS dated (source_table, row_id, old_bill_month)
WHERE day(old_bill_month) > 1
