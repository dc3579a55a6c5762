-- Churn in and right after the billed months that show each signal.
WITH base AS (
    SELECT DISTINCT customer_id, m, datediff('month', m, churn_date) IN (0, 1) AS leaves
    FROM fact_billing
    JOIN $current_customers USING (customer_id)
    JOIN $calendar_months ON m = date_trunc('month', bill_month)
    WHERE m < (SELECT max(month_start) FROM dim_date) AND (churn_date IS NULL OR churn_date >= m)
),
counts (signal_name, customer_months, churned) AS (
    SELECT 'ALL', count(*), count(*) FILTER (leaves) FROM base
    UNION ALL
    SELECT 'DOWNGRADE', count(*), count(*) FILTER (leaves)
    FROM base
    SEMI JOIN $plan_downgrades AS s
        ON s.customer_id = base.customer_id AND date_trunc('month', bill_month) = m
    UNION ALL
    SELECT 'REVENUE_DROP', count(*), count(*) FILTER (leaves)
    FROM base
    SEMI JOIN $revenue_drops AS s ON s.customer_id = base.customer_id AND bill_month = m
    UNION ALL
    SELECT 'DUPLICATE_CHARGE', count(*), count(*) FILTER (leaves)
    FROM base
    JOIN $reconcile_usage_billing USING (customer_id, m)
    WHERE leakage_category = 'OVER_BILLING_DUPLICATE'
),
rates AS (SELECT *, churned / nullif(customer_months, 0) AS churn_rate FROM counts)
SELECT *, churn_rate / (SELECT nullif(churn_rate, 0) FROM rates WHERE signal_name = 'ALL') AS lift
FROM rates
