-- The rental lines, each with its calendar month.
SELECT *, date_trunc('month', bill_month)::DATE AS m
FROM fact_billing
WHERE upper(trim(charge_type, ' ')) = 'RENTAL'
