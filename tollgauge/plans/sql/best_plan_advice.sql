-- Each active customer's events, priced under every plan of their type.
WITH quotes AS (
    SELECT
        customer_key,
        base_plan_id,
        tried.plan_id,
        tried.plan_key,
        count(DISTINCT m) AS usage_months,
        round_even(usage_months::INTEGER * tried.monthly_rental + coalesce(sum(
            units::DECIMAL(20, 3) * CASE kind
                WHEN 'VOICE' THEN tried.per_min_rate
                WHEN 'DATA' THEN tried.per_gb_rate
                ELSE tried.per_sms_rate
            END
        ), 0), 2) AS cost
    FROM dim_customer
    JOIN $distinct_events USING (customer_id)
    JOIN $current_plans AS base ON base.plan_id = base_plan_id
    JOIN $current_plans AS tried ON tried.plan_type = base.plan_type OR tried.plan_id = base.plan_id
    WHERE NOT churn_flag AND m IS NOT NULL
    GROUP BY customer_key, base_plan_id, tried.plan_id, tried.plan_key, tried.monthly_rental
)
SELECT
    customer_key,
    own.base_plan_id,
    own.usage_months,
    own.cost AS current_cost,
    best.plan_id AS best_plan_id,
    best.cost AS best_cost,
    own.cost - best.cost AS saving
FROM quotes own
JOIN quotes best USING (customer_key)
WHERE own.plan_id = own.base_plan_id
QUALIFY row_number() OVER (
    PARTITION BY customer_key ORDER BY best.cost, best.plan_id <> own.plan_id, best.plan_key DESC
) = 1
