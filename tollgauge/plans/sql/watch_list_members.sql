-- Who is on the weekly watch list, whatever their score.
SELECT
    customer.* EXCLUDE (base_plan_id, churn_flag, churn_date),
    tier AS plan_tier,
    plan_name,
    monthly_rental
FROM $staged_customers AS customer
JOIN $current_plans ON plan_id = base_plan_id
WHERE NOT churn_flag AND tenure_months <= 6 AND complaint_count >= 2
