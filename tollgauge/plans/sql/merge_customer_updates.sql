-- The customer dimension after each id's latest care record is applied.
WITH latest AS (
    SELECT * EXCLUDE (record_id, updated_at)
    FROM $care_states
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT *, 'KEPT' AS origin FROM dim_customer ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_key, latest.*, 'UPDATED' FROM dim_customer JOIN latest USING (customer_id)
UNION ALL
SELECT
    coalesce((SELECT max(customer_key) FROM dim_customer), 0)
        + row_number() OVER (ORDER BY customer_id),
    *,
    'INSERTED'
FROM latest ANTI JOIN dim_customer USING (customer_id)
