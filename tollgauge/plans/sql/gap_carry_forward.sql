-- Each customer's clean months, walked in order with a balance.
WITH RECURSIVE clean AS (
    SELECT customer_id, m, gap, row_number() OVER (PARTITION BY customer_id ORDER BY m) AS place
    FROM $reconcile_usage_billing
    WHERE leakage_category = 'CLEAN'
),
walk AS (
    SELECT *, 0::DECIMAL(38, 2) AS carried_in FROM clean WHERE place = 1
    UNION ALL
    SELECT clean.*, if(abs(carried_in + walk.gap) > 5, 0, carried_in + walk.gap)
    FROM walk
    JOIN clean ON clean.customer_id = walk.customer_id AND clean.place = walk.place + 1
)
SELECT
    * EXCLUDE (place),
    if(abs(carried_in + gap) > 5, -(carried_in + gap), 0) AS adjustment_amt,
    if(abs(carried_in + gap) > 5, 0, carried_in + gap) AS carried_out
FROM walk
