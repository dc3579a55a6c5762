-- Each state of a customer that differs from the one before it.
WITH states AS (
    SELECT customer_id, region, segment, base_plan_id, churn_at::DATE AS churn_date, updated_at
    FROM $tidy_care_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, updated_at)
    UNION ALL
    SELECT customer_id, region, segment, base_plan_id, churn_date, NULL FROM $current_customers
),
changes AS (
    FROM states
    QUALIFY lag([region, segment, base_plan_id, churn_date::VARCHAR])
        OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
        IS DISTINCT FROM [region, segment, base_plan_id, churn_date::VARCHAR]
)
SELECT
    customer_id,
    row_number() OVER history AS version_no,
    region,
    segment,
    base_plan_id,
    churn_date,
    (updated_at::VARCHAR || '+00')::TIMESTAMPTZ AS valid_from,
    lead((updated_at::VARCHAR || '+00')::TIMESTAMPTZ) OVER history AS valid_to,
    lead(updated_at) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
