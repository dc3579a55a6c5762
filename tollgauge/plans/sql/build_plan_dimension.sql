-- The price list as a plan dimension.
SELECT
    row_number() OVER (ORDER BY line_no) AS plan_key,
    plan_id,
    upper(plan_type[1]) || lower(plan_type[2:]) || if(tier = '', '', ' ' || tier) AS plan_name,
    plan_type,
    tier,
    monthly_rental,
    incl_minutes,
    incl_gb,
    CASE tier WHEN 'S' THEN 100 WHEN 'M' THEN 300 WHEN 'L' THEN 1000 ELSE 0 END::BIGINT AS incl_sms,
    per_min_rate,
    per_gb_rate,
    round_even(per_min_rate * 0.5, 2)::DECIMAL(8, 4) AS per_sms_rate
FROM (
    SELECT *, split_part(plan_id, '_', 1) AS plan_type, split_part(plan_id, '_', 2) AS tier
    FROM tariff_sheet
)
