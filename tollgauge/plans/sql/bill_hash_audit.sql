-- The lines whose stored fingerprint is not that of their content.
SELECT
    bill_id,
    bill_line_hash,
    sha1(concat_ws(
        '|',
        coalesce(customer_id, 'nan'),
        coalesce(bill_month::VARCHAR, 'nan'),
        coalesce(upper(trim(charge_type, ' ')), 'nan'),
        coalesce(plan_id, 'nan'),
        coalesce(regexp_replace(billed_amount::VARCHAR, '(\.\d)0', '\1'), 'nan')
    )) AS computed_hash,
    if(bill_line_hash IS NULL, 'MISSING', 'CHANGED') AS finding
FROM fact_billing
WHERE bill_line_hash IS DISTINCT FROM computed_hash
