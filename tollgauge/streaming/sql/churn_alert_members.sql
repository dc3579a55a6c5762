-- Who is on the streamed early-warning list, whatever their score.
SELECT customer_id, record_id, complaint_count
FROM customer_feed
WHERE customer_id IS NOT NULL
WINDOW latest_first AS (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, record_id DESC
)
QUALIFY row_number() OVER latest_first = 1
    AND churn_at IS NULL
    AND signup_at >= '2023-01-01'
    AND complaint_count >= 2
    AND base_plan_id IN (SELECT plan_id FROM dim_plan)
