-- Every registration, with measures of its rows in the daily usage and billing marts.
WITH daily AS (
    SELECT *, usage_date >= max(usage_date) OVER () - INTERVAL 3 MONTH AS is_recent
    FROM $mart_daily_usage
),
activity AS (FROM daily UNION ALL BY NAME FROM $mart_billing_fact)
SELECT
    customer_key,
    region,
    segment,
    tenure_months,
    complaint_count,
    churn_flag,
    tier AS plan_tier,
    plan_type,
    monthly_rental,
    coalesce(avg(daily_charge), 0) AS avg_daily_charge,
    coalesce(stddev_samp(daily_charge), 0) AS usage_volatility,
    coalesce(max(daily_charge), 0) AS max_daily_charge,
    count(activity.customer_id) - count(bill_id) AS usage_days,
    coalesce(avg(daily_charge) FILTER (is_recent), 0) AS avg_charge_last_3mo,
    coalesce(avg(daily_charge) FILTER (NOT is_recent), 0) AS avg_charge_earlier,
    coalesce(avg(daily_charge) FILTER (is_recent) - avg(daily_charge) FILTER (NOT is_recent), 0)
        AS usage_trend,
    coalesce(sum(billed_amount), 0) AS total_billed,
    coalesce(avg(billed_amount), 0) AS avg_bill_amount,
    count(DISTINCT bill_month) AS billing_months,
    coalesce(sum(billed_amount) FILTER (charge_type = 'Overage'), 0) AS total_overage,
    coalesce(sum(billed_amount) FILTER (charge_type = 'Rental'), 0) AS total_rental,
    if(total_rental > 0, total_overage / total_rental, 0) AS overage_ratio
FROM $staged_customers
LEFT JOIN $current_plans ON plan_id = base_plan_id
LEFT JOIN activity USING (customer_key)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
