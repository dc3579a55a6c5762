-- Every line but the first of each customer's fingerprint.
SELECT
    bill_id,
    min(bill_id) OVER (PARTITION BY customer_id, bill_line_hash) AS original_bill_id,
    customer_id,
    bill_month,
    billed_amount AS refund_amt
FROM fact_billing
WHERE customer_id IS NOT NULL AND bill_line_hash IS NOT NULL
QUALIFY bill_id > original_bill_id
