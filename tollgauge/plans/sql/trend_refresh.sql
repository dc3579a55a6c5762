-- Where the trend reports of the given tables differ from those with both feeds merged in.
WITH merged_customers AS (FROM $merge_customer_updates),
merged_usage AS (
    FROM $rate_usage
    UNION ALL
    FROM fact_usage ANTI JOIN usage_feed USING (usage_id)
),
later AS (
    WITH dim_customer AS (FROM merged_customers), fact_usage AS (FROM merged_usage)
    FROM $trend_amounts
),
sides AS (
    SELECT *, false AS is_later FROM $trend_amounts
    UNION ALL
    SELECT *, true FROM later
)
SELECT
    report,
    customer_id,
    customer_key,
    period,
    CASE
        WHEN count(*) = 2 THEN 'RESTATED' WHEN bool_or(is_later) THEN 'ADDED' ELSE 'REMOVED'
    END AS change,
    max(amount) FILTER (NOT is_later) AS previous_amt,
    max(amount) FILTER (is_later) AS current_amt
FROM sides
GROUP BY report, customer_id, customer_key, period
HAVING count(*) = 1 OR previous_amt IS DISTINCT FROM current_amt
