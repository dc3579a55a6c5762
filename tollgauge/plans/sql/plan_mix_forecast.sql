-- Every customer's state in every month, and twelve steps of the moves seen.
WITH RECURSIVE billed AS (
    SELECT customer_id, m, arg_max(plan_id, bill_id) AS plan_id
    FROM $rental_lines
    WHERE customer_id IS NOT NULL
        AND plan_id IN (SELECT plan_id FROM dim_plan)
        AND bill_month IN (SELECT date FROM dim_date)
    GROUP BY customer_id, m
),
history AS (
    SELECT customer_id, m, plan_id
    FROM (SELECT customer_id, min(m) AS since FROM billed GROUP BY customer_id)
    JOIN $calendar_months ON m >= since
    LEFT JOIN billed USING (customer_id, m)
),
states AS (SELECT plan_id, monthly_rental FROM $current_plans UNION ALL SELECT NULL, 0),
seen AS (
    SELECT
        was.plan_id AS source,
        became.plan_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY was.plan_id) AS share
    FROM history was
    JOIN history became
        ON became.customer_id = was.customer_id AND became.m = was.m + INTERVAL 1 MONTH
    GROUP BY was.plan_id, became.plan_id
),
shares AS (
    FROM seen
    UNION ALL
    SELECT plan_id, plan_id, if(EXISTS (FROM seen WHERE source IS NOT DISTINCT FROM plan_id), 0, 1)
    FROM states
),
outlook (months_ahead, plan_id, expected_customers) AS (
    SELECT 0::BIGINT, states.plan_id, count(customer_id)::DOUBLE
    FROM states
    LEFT JOIN (FROM history WHERE m = (SELECT max(month_start) FROM dim_date)) AS latest
        ON latest.plan_id IS NOT DISTINCT FROM states.plan_id
    GROUP BY states.plan_id
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * share)
    FROM outlook
    JOIN shares ON source IS NOT DISTINCT FROM plan_id
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT outlook.*, expected_customers * monthly_rental AS expected_rental
FROM outlook
JOIN states ON states.plan_id IS NOT DISTINCT FROM outlook.plan_id
WHERE months_ahead > 0
