-- Daily charges, with the sum of each registration's last 90 days.
SELECT *, sum(daily_charge) OVER last_days AS rolling_90d_charge
FROM $mart_daily_usage
WHERE usage_date IS NOT NULL
WINDOW last_days AS (PARTITION BY customer_key ORDER BY usage_date RANGE INTERVAL 89 DAY PRECEDING)
