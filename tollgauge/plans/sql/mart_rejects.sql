-- The fact ids that lack a customer, a plan or a date.
SELECT
    fact_table AS source_table,
    row_id,
    customers = 0 AS no_customer,
    plans = 0 AS no_plan,
    dates = 0 AS no_date,
    count(*) AS copies,
    amount
FROM $fact_rows
WHERE no_customer OR no_plan OR no_date
GROUP BY ALL
