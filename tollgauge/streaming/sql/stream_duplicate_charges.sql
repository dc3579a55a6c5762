-- The fingerprints that stand on several lines of one customer.
SELECT
    customer_id,
    bill_line_hash,
    count(*) + 1 AS line_count,
    original_bill_id,
    coalesce(sum(refund_amt), 0) AS excess_amt
FROM $duplicate_line_refunds
JOIN fact_billing USING (bill_id, customer_id)
GROUP BY ALL
