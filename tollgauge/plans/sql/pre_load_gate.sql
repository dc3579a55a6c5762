-- The four checks on landed files.
WITH clean AS (FROM $bill_run)
SELECT
    *,
    if(check_name LIKE '%tie_out', abs(observed - expected) < 1, observed <= expected) AS passed
FROM (
    SELECT
        'usage_tie_out',
        (SELECT coalesce(sum(billed_amount), 0) FROM clean WHERE charge_type = 'USAGE'),
        (SELECT coalesce(sum(expected_charge), 0) FROM fact_usage)
    UNION ALL
    SELECT
        'ledger_tie_out',
        (SELECT coalesce(sum(billed_amount), 0) FROM fact_billing)
            - (SELECT coalesce(sum(billed_amount), 0) FROM clean),
        (SELECT coalesce(sum(amount_impact), 0) FROM anomaly_ledger)
    UNION ALL
    SELECT 'month_alignment', count(*), 0 FROM fact_billing WHERE day(bill_month) IS DISTINCT FROM 1
    UNION ALL
    SELECT 'month_count', count(DISTINCT bill_month), 18 FROM fact_billing
) AS checks (check_name, observed, expected)
