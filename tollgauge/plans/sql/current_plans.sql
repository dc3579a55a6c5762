-- Each plan id's row with the highest key, staged.
SELECT *
FROM $staged_plans
QUALIFY plan_key = max(plan_key) OVER (PARTITION BY plan_id)
