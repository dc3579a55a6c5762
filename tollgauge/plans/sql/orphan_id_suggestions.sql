-- The unknown ids in both facts, each with the one known id that it resembles.
WITH known (id_column, id) AS (
    SELECT 'customer_id', customer_id FROM dim_customer
    UNION
    SELECT 'plan_id', plan_id FROM dim_plan
),
orphans (source_table, id_column, orphan_id, amount) AS (
    SELECT fact_table, 'customer_id', customer_id, amount FROM $fact_rows WHERE customers = 0
    UNION ALL
    SELECT fact_table, 'plan_id', plan_id, amount FROM $fact_rows WHERE plans = 0
)
SELECT
    source_table,
    id_column,
    orphan_id,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount,
    (
        SELECT if(count(*) = 1, any_value(id), NULL)
        FROM known
        WHERE known.id_column = orphans.id_column
            AND upper(trim(id, ' ')) = upper(trim(orphan_id, ' '))
    ) AS suggested_id
FROM orphans
WHERE orphan_id IS NOT NULL
GROUP BY source_table, id_column, orphan_id
