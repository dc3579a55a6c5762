-- Daily charges, with the sum of each registration's last 90 rows.
SELECT *, sum(daily_charge) OVER last_rows AS rolling_90d_charge
FROM $mart_daily_usage
WINDOW last_rows AS (PARTITION BY customer_key ORDER BY usage_date NULLS LAST ROWS 89 PRECEDING)
