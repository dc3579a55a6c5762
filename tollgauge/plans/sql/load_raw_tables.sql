-- The rows of each landed table.
SELECT 'dim_plan' AS table_name, count(*) AS row_count FROM dim_plan
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_usage', count(*) FROM fact_usage
UNION ALL SELECT 'fact_billing', count(*) FROM fact_billing
UNION ALL SELECT 'anomaly_ledger', count(*) FROM anomaly_ledger
