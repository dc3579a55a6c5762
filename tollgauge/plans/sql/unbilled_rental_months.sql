-- The contract months without a rental line.
SELECT
    c.customer_id,
    c.m,
    EXISTS (
        FROM $distinct_events AS event WHERE event.customer_id = c.customer_id AND event.m = c.m
    ) AS had_usage,
    monthly_rental AS missed_rental
FROM $contract_months AS c
ANTI JOIN $rental_lines USING (customer_id, m)
LEFT JOIN $current_plans AS p ON p.plan_id = base_plan_id
