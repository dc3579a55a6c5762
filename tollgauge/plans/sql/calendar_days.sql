-- Each day's row with the highest key.
SELECT *
FROM dim_date
QUALIFY date_key = max(date_key) OVER (PARTITION BY date)
