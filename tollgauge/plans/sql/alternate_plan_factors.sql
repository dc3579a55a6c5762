-- The ratio of summed unit rates for each plan and each other plan.
WITH rates AS (
    SELECT plan_id, per_min_rate + per_gb_rate + per_sms_rate AS total FROM $current_plans
)
SELECT
    own.plan_id,
    other.plan_id AS other_plan_id,
    if(own.total = 0, 1, other.total / own.total) AS rate_factor
FROM rates own
JOIN rates other ON other.plan_id <> own.plan_id
