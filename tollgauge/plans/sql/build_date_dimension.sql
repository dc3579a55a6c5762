-- The 18 months that follow the calendar, day by day.
WITH period AS (
    SELECT date_trunc('month', max(date)) + INTERVAL 1 MONTH AS start FROM dim_date
)
SELECT
    strftime(date, '%Y%m%d')::BIGINT AS date_key,
    date,
    year(date) AS year,
    month(date) AS month,
    quarter(date) AS quarter,
    strftime(date, '%b') AS month_name,
    isodow(date) - 1 AS day_of_week,
    isodow(date) > 5 AS is_weekend,
    date_trunc('month', date)::DATE AS month_start
FROM (
    SELECT unnest(range(start, start + INTERVAL 18 MONTH, INTERVAL 1 DAY))::DATE AS date FROM period
)
