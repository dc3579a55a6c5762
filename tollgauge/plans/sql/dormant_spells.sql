-- The runs of 90 or more consecutive days on which a registered customer had no event.
WITH active AS (
    SELECT customer_id, churn_date, day::DATE AS usage_date
    FROM $current_customers
    JOIN (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM dim_date)
        ON day BETWEEN signup_date AND coalesce(churn_date, 'infinity'::DATE)
),
silent AS (
    SELECT *, usage_date - row_number() OVER (PARTITION BY customer_id ORDER BY usage_date)::INT AS run
    FROM active
    ANTI JOIN fact_usage USING (customer_id, usage_date)
)
SELECT
    customer_id,
    min(usage_date) AS first_day,
    max(usage_date) AS last_day,
    count(*) AS silent_days,
    CASE
        WHEN last_day < last_active THEN 'USAGE'
        WHEN last_day = churn_date THEN 'CHURN'
        ELSE 'OPEN'
    END AS ended_by
FROM silent
JOIN (SELECT customer_id, max(usage_date) AS last_active FROM active GROUP BY ALL) USING (customer_id)
GROUP BY customer_id, run, churn_date, last_active
HAVING silent_days >= 90
