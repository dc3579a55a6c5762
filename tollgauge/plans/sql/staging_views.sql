-- The rows that show each tidied label.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_customer', 'region', region FROM $staged_customers
    UNION ALL SELECT 'dim_customer', 'segment', segment FROM $staged_customers
    UNION ALL SELECT 'dim_plan', 'plan_name', plan_name FROM $staged_plans
    UNION ALL SELECT 'dim_plan', 'plan_type', plan_type FROM $staged_plans
    UNION ALL SELECT 'dim_plan', 'tier', tier FROM $staged_plans
    UNION ALL SELECT 'dim_date', 'month_name', month_name FROM $staged_dates
    UNION ALL SELECT 'fact_usage', 'event_type', event_type FROM $staged_usage
    UNION ALL SELECT 'fact_billing', 'charge_type', charge_type FROM $staged_billing
) AS labels (table_name, column_name, label)
GROUP BY ALL
