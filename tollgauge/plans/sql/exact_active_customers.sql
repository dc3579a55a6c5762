-- The exact numbers of distinct customers per plan that the sketches estimate.
WITH visits AS (
    SELECT plan_id, date_trunc('month', usage_date)::DATE AS m, customer_id, count(*) AS events
    FROM fact_usage
    SEMI JOIN dim_plan USING (plan_id)
    WHERE customer_id IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    plan_id,
    m,
    sum(events)::BIGINT AS event_count,
    count(*) AS month_customers,
    (
        SELECT count(DISTINCT customer_id)
        FROM visits recent
        WHERE recent.plan_id = visits.plan_id
            AND recent.m BETWEEN visits.m - INTERVAL 2 MONTH AND visits.m
    ) AS quarter_customers
FROM visits
GROUP BY plan_id, m
