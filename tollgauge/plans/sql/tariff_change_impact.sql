-- Each continuing plan's customer-months, priced under both price lists.
WITH price_lists AS (
    SELECT 'old' AS list, * FROM $current_plans
    UNION ALL
    SELECT 'new', * FROM $build_plan_dimension
),
costs AS (
    SELECT
        list,
        plan_id,
        customer_id,
        m,
        monthly_rental + coalesce(sum(round_even(units::DECIMAL(20, 3) * CASE kind
            WHEN 'VOICE' THEN per_min_rate WHEN 'DATA' THEN per_gb_rate ELSE per_sms_rate
        END, 2)), 0) AS cost
    FROM $distinct_events
    JOIN price_lists USING (plan_id)
    GROUP BY list, plan_id, customer_id, m, monthly_rental
)
SELECT
    plan_id,
    count(*) AS customer_months,
    sum(was.cost) AS old_revenue,
    sum(will.cost) AS new_revenue,
    count(*) FILTER (will.cost > was.cost) AS dearer_months
FROM costs was
JOIN costs will USING (plan_id, customer_id, m)
WHERE was.list = 'old' AND will.list = 'new'
GROUP BY plan_id
