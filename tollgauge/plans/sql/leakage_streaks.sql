-- Runs of two or more flagged months, each grown from its first month.
WITH RECURSIVE flagged AS (
    SELECT customer_id, m, coalesce(gap, 0) AS gap
    FROM $reconcile_usage_billing
    WHERE leakage_category <> 'CLEAN'
),
runs AS (
    SELECT f.*, f.m AS first_month
    FROM flagged f
    ANTI JOIN flagged prior
        ON prior.customer_id = f.customer_id AND prior.m = f.m - INTERVAL 1 MONTH
    UNION ALL
    SELECT f.*, first_month
    FROM runs
    JOIN flagged f ON f.customer_id = runs.customer_id AND f.m = runs.m + INTERVAL 1 MONTH
)
SELECT
    customer_id, first_month, max(m) AS last_month, count(*) AS streak_months, sum(gap) AS net_gap
FROM runs
GROUP BY ALL
HAVING count(*) >= 2
