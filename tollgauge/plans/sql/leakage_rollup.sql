-- The reconciliation by month, region and segment, with subtotals.
SELECT
    CASE grouping(m, region, segment)
        WHEN 0 THEN 'SEGMENT' WHEN 1 THEN 'REGION' WHEN 3 THEN 'MONTH' ELSE 'TOTAL'
    END AS grain,
    m,
    region,
    segment,
    count(*) AS customer_months,
    count(*) FILTER (leakage_category <> 'CLEAN') AS flagged,
    coalesce(sum(r.expected_amt), 0) AS expected_amt,
    coalesce(sum(-gap) FILTER (leakage_category <> 'CLEAN' AND gap < 0), 0) AS under_billed,
    coalesce(sum(gap) FILTER (leakage_category <> 'CLEAN' AND gap > 0), 0) AS over_billed,
    if(sum(r.expected_amt) > 0, under_billed / sum(r.expected_amt), NULL) AS leakage_rate
FROM $reconcile_usage_billing AS r
JOIN $current_customers USING (customer_id)
GROUP BY ROLLUP (m, region, segment)
HAVING count(*) > 0
