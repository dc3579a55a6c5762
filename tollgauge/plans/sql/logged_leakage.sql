-- The ledger entries that record leakage in a known customer-month.
SELECT
    customer_id,
    date_trunc('month', bill_month)::DATE AS m,
    upper(trim(anomaly_type, ' ')) AS kind,
    amount_impact
FROM anomaly_ledger
WHERE customer_id IS NOT NULL
    AND bill_month IS NOT NULL
    AND kind IN ('OVER_BILLING_DUPLICATE', 'UNBILLED_USAGE_LEAKAGE', 'RATING_ERROR')
