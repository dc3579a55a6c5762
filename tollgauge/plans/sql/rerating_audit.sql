-- The events whose stored charge is missing or more than two cents off.
SELECT
    usage_id,
    customer_id,
    plan_id,
    expected_charge,
    round_even(units::DECIMAL(20, 3) * CASE kind
        WHEN 'VOICE' THEN per_min_rate WHEN 'DATA' THEN per_gb_rate ELSE per_sms_rate
    END, 2) AS rerated_charge,
    expected_charge - rerated_charge AS difference
FROM $distinct_events
JOIN $current_plans USING (plan_id)
WHERE units IS NOT NULL AND (expected_charge IS NULL OR abs(difference) > 0.02)
