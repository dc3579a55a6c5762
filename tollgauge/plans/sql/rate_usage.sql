-- The latest record of each event, priced by its plan.
SELECT
    usage_id,
    customer_id,
    day AS usage_date,
    event_type,
    quantity AS units,
    plan_id,
    try_cast(round_even(quantity::DECIMAL(20, 3) * CASE upper(trim(event_type, ' '))
        WHEN 'VOICE' THEN per_min_rate
        WHEN 'DATA' THEN per_gb_rate
        ELSE per_sms_rate
    END, 2) AS DECIMAL(12, 2)) AS expected_charge
FROM $converted_records
LEFT JOIN $current_plans USING (plan_id)
QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY record_id DESC) = 1
