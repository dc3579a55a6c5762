-- The figure of each row in the two trend reports.
SELECT
    'rolling_usage_rows' AS report, customer_id, customer_key, usage_date AS period,
    rolling_90d_charge AS amount
FROM $rolling_usage_rows
UNION ALL
SELECT 'revenue_drops', customer_id, NULL, bill_month, mom_delta
FROM $revenue_drops
