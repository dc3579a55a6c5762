-- Logged against detected leakage, per customer-month.
WITH logged AS (
    SELECT
        customer_id,
        m,
        if(count(DISTINCT kind) > 1, 'MULTIPLE', any_value(kind)) AS kind,
        sum(amount_impact) AS impact
    FROM $logged_leakage
    GROUP BY customer_id, m
),
pairs AS (
    SELECT
        coalesce(kind, 'NONE') AS planted,
        coalesce(leakage_category, 'NOT_RECONCILED') AS detected,
        count(*) AS customer_months,
        coalesce(sum(impact), 0) AS amount_impact
    FROM $reconcile_usage_billing
    FULL JOIN logged USING (customer_id, m)
    GROUP BY ALL
)
SELECT
    planted,
    detected,
    customer_months,
    customer_months / sum(customer_months) OVER (PARTITION BY planted) AS planted_share,
    amount_impact,
    detected = CASE planted
        WHEN 'RATING_ERROR' THEN 'RATING_VARIANCE' WHEN 'NONE' THEN 'CLEAN' ELSE planted
    END AS as_intended
FROM pairs
