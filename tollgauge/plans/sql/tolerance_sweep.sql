-- The reconciliation classified again at each tolerance.
WITH trials AS (
    SELECT
        unnest([0, 1, 2, 5, 10, 20, 50])::DECIMAL(12, 2) AS tolerance_amt,
        gap,
        dup_lines,
        EXISTS (
            FROM $logged_leakage AS entry WHERE entry.customer_id = r.customer_id AND entry.m = r.m
        ) AS logged
    FROM $reconcile_usage_billing AS r
)
SELECT
    tolerance_amt,
    count(*) FILTER (alarm) AS flagged,
    count(*) FILTER (logged) AS faulty,
    count(*) FILTER (alarm AND logged) AS caught,
    caught / nullif(flagged, 0) AS precision_score,
    caught / nullif(faulty, 0) AS recall_score,
    coalesce(sum(abs(gap)) FILTER (NOT alarm), 0) AS tolerated_amt
FROM (
    SELECT *, gap IS NULL OR (dup_lines > 0 AND gap > 0) OR abs(gap) > tolerance_amt AS alarm
    FROM trials
)
GROUP BY tolerance_amt
