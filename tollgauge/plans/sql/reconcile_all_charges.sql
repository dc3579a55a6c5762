-- Each customer-month with mart usage, against all of its bill lines.
WITH owed AS (
    SELECT customer_id, date_trunc('month', usage_date)::DATE AS m, sum(expected_charge) AS amount
    FROM $mart_usage_fact
    GROUP BY ALL
)
SELECT
    owed.customer_id,
    m,
    owed.amount AS expected_amt,
    sum(line.billed_amount) AS billed_amt,
    billed_amt - expected_amt AS gap,
    nullif(count(line.bill_id), 0) - count(DISTINCT line.bill_line_hash) AS dup_lines,
    CASE
        WHEN dup_lines > 0 AND gap > 0 THEN 'OVER_BILLING_DUPLICATE'
        WHEN gap < -5 THEN 'UNBILLED_USAGE_LEAKAGE'
        WHEN gap BETWEEN -5 AND 5 THEN 'CLEAN'
        ELSE 'RATING_VARIANCE'
    END AS leakage_category
FROM owed
LEFT JOIN $mart_billing_fact AS line
    ON line.customer_id = owed.customer_id
    AND date_trunc('month', line.bill_month) = m
GROUP BY owed.customer_id, m, owed.amount
