-- Each customer's leaks and catch-ups walked in order, and all that was paid applied oldest first.
WITH RECURSIVE faulty AS (
    SELECT customer_id, m, true AS explained FROM $logged_leakage
    UNION
    SELECT customer_id, date_trunc('month', bill_month)::DATE, true
    FROM $staged_billing
    WHERE charge_type = 'Usage'
        AND bill_id IN (SELECT bill_id FROM $bill_hash_audit WHERE finding = 'CHANGED')
),
months AS (
    SELECT
        customer_id,
        m,
        gap,
        row_number() OVER history AS place,
        sum(greatest(-gap, 0)) OVER history AS leaked_so_far
    FROM $two_sided_reconciliation
    LEFT JOIN faulty USING (customer_id, m)
    WHERE gap < -5 OR (gap > 0 AND dup_lines = 0 AND explained IS NULL)
    WINDOW history AS (PARTITION BY customer_id ORDER BY m)
),
walk AS (
    SELECT customer_id, place, 0::DECIMAL(38, 2) AS paid FROM months WHERE place = 1
    UNION ALL
    SELECT months.customer_id, months.place, least(paid + greatest(gap, 0), leaked_so_far)
    FROM walk
    JOIN months ON months.customer_id = walk.customer_id AND months.place = walk.place + 1
)
SELECT
    customer_id,
    m,
    datediff('month', m, '2023-07-01') AS age_months,
    -gap AS leaked_amt,
    least(leaked_amt, greatest(paid - (leaked_so_far - leaked_amt), 0)) AS recovered_amt,
    leaked_amt - recovered_amt AS outstanding_amt
FROM months
JOIN (SELECT customer_id, max(paid) AS paid FROM walk GROUP BY customer_id) USING (customer_id)
WHERE gap < 0
