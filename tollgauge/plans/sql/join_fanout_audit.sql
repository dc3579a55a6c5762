-- Fact rows by their number of partners in each join.
WITH facts AS (FROM $fact_rows),
joins (fact_table, joined_on) AS (
    VALUES
    ('fact_usage', 'customer_id'),
    ('fact_usage', 'plan_id'),
    ('fact_usage', 'date'),
    ('fact_billing', 'customer_id'),
    ('fact_billing', 'plan_id'),
    ('fact_billing', 'date'),
    ('fact_billing', 'month_start')
),
matches (fact_table, joined_on, partners) AS (
    SELECT fact_table, 'customer_id', customers FROM facts
    UNION ALL SELECT fact_table, 'plan_id', plans FROM facts
    UNION ALL SELECT fact_table, 'date', dates FROM facts
    UNION ALL SELECT fact_table, 'month_start', month_starts FROM facts
)
SELECT
    fact_table,
    joined_on,
    count(*) FILTER (partners = 0) AS unmatched,
    count(*) FILTER (partners = 1) AS matched_once,
    count(*) FILTER (partners > 1) AS matched_many,
    coalesce(sum(partners), 0)::BIGINT AS joined_rows,
    unmatched = 0 AND matched_many = 0 AS passed
FROM joins
LEFT JOIN matches USING (fact_table, joined_on)
GROUP BY fact_table, joined_on
