-- The leakage report of the given tables beside that of the tables with both feeds merged in.
WITH merged_customers AS (FROM $merge_customer_updates),
merged_usage AS (
    FROM $rate_usage
    UNION ALL
    FROM fact_usage ANTI JOIN usage_feed USING (usage_id)
),
earlier AS (
    SELECT customer_id, m, leakage_category AS previous_category FROM $reconcile_usage_billing
),
later AS (
    WITH dim_customer AS (FROM merged_customers), fact_usage AS (FROM merged_usage)
    FROM $reconcile_usage_billing
)
FROM earlier
FULL JOIN later USING (customer_id, m)
