-- Every network record in the usage schema, with its first conversion error.
SELECT
    usage_id,
    customer_id,
    day AS usage_date,
    event_type,
    quantity AS units,
    plan_id,
    NULL::DECIMAL(12, 2) AS expected_charge,
    CASE
        WHEN r.usage_date IS NOT NULL AND day IS NULL THEN 'usage_date'
        WHEN r.units IS NOT NULL AND quantity IS NULL THEN 'units'
    END AS cast_error
FROM $converted_records AS r
