-- Each month's 100 largest amounts of unbilled usage.
SELECT
    m,
    row_number() OVER largest_first AS leak_rank,
    customer_id,
    -gap AS leaked_amt,
    sum(gap) OVER largest_first / sum(gap) OVER (PARTITION BY m) AS cumulative_share
FROM $reconcile_usage_billing
WHERE leakage_category = 'UNBILLED_USAGE_LEAKAGE'
WINDOW largest_first AS (PARTITION BY m ORDER BY gap, customer_id)
QUALIFY leak_rank <= 100
