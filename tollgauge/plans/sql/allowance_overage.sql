-- The customer-months whose units exceed an allowance of their plan.
WITH used AS (
    SELECT
        customer_id,
        m,
        plan_id,
        coalesce(sum(units) FILTER (kind = 'VOICE'), 0) AS minutes,
        coalesce(sum(units) FILTER (kind = 'DATA'), 0) AS gb,
        coalesce(sum(units), 0) - minutes - gb AS messages
    FROM $distinct_events
    WHERE customer_id IS NOT NULL AND m IS NOT NULL
    GROUP BY customer_id, m, plan_id
)
SELECT
    customer_id,
    m,
    plan_id,
    if(minutes > incl_minutes, minutes - incl_minutes, 0) AS excess_minutes,
    if(gb > incl_gb, gb - incl_gb, 0) AS excess_gb,
    if(messages > incl_sms, messages - incl_sms, 0) AS excess_sms,
    round_even(
        excess_minutes * per_min_rate + excess_gb * per_gb_rate + excess_sms * per_sms_rate, 2
    ) AS overage_charge
FROM used
JOIN $current_plans USING (plan_id)
WHERE excess_minutes + excess_gb + excess_sms > 0
