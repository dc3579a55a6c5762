-- The fact rows that the marts leave out before or after both feeds, by what became of them.
WITH registered AS (SELECT DISTINCT customer_id FROM $merge_customer_updates),
arrived AS (FROM $rate_usage),
opening AS (
    SELECT *,
        CASE
            WHEN fact_table = 'fact_usage' AND row_id IN (SELECT usage_id FROM arrived)
                THEN 'REPLACED'
            WHEN plans > 0 AND dates > 0 AND customer_id IN (FROM registered) THEN 'RELEASED'
            ELSE 'HELD'
        END AS outcome
    FROM $fact_rows
),
added AS (
    WITH dim_customer AS (FROM registered), fact_usage AS (FROM arrived)
    SELECT *, 'ADDED' AS outcome FROM $fact_rows WHERE fact_table = 'fact_usage'
)
SELECT
    fact_table AS source_table,
    date_trunc('month', day)::DATE AS m,
    CASE WHEN plans = 0 THEN 'NO_PLAN' WHEN dates = 0 THEN 'NO_DATE' ELSE 'NO_CUSTOMER' END
        AS reason,
    outcome,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount
FROM (FROM opening UNION ALL FROM added)
WHERE least(customers, plans, dates) = 0
GROUP BY ALL
