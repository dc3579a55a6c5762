-- Every customer-month that has events or usage lines.
SELECT
    customer_id,
    m,
    coalesce(sum(expected_charge), 0) AS expected_amt,
    coalesce(sum(billed_amount), 0) AS billed_amt,
    billed_amt - expected_amt AS gap,
    count(bill_id) - count(DISTINCT bill_line_hash) AS dup_lines,
    CASE
        WHEN count(bill_id) = 0 THEN 'USAGE_ONLY'
        WHEN count(usage_id) = 0 THEN 'BILL_ONLY'
        ELSE 'BOTH'
    END AS sides,
    CASE
        WHEN dup_lines > 0 AND gap > 0 THEN 'OVER_BILLING_DUPLICATE'
        WHEN gap < -5 THEN 'UNBILLED_USAGE_LEAKAGE'
        WHEN gap <= 5 THEN 'CLEAN'
        WHEN sides = 'BILL_ONLY' THEN 'BILLED_WITHOUT_USAGE'
        ELSE 'RATING_VARIANCE'
    END AS leakage_category
FROM (
    FROM $distinct_events
    UNION ALL BY NAME
    SELECT *, date_trunc('month', bill_month)::DATE AS m
    FROM $staged_billing
    WHERE charge_type = 'Usage'
)
WHERE customer_id IS NOT NULL AND m IS NOT NULL
GROUP BY customer_id, m
