-- Each month's customers against those of the month before.
WITH revenue AS (
    SELECT
        customer_id,
        date_trunc('month', bill_month)::DATE AS m,
        coalesce(sum(billed_amount), 0) AS closing
    FROM fact_billing
    WHERE customer_id IS NOT NULL AND bill_month IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    FROM revenue
    FULL JOIN (
        SELECT customer_id, (m + INTERVAL 1 MONTH)::DATE AS m, closing AS opening FROM revenue
    ) USING (customer_id, m)
)
SELECT
    m,
    coalesce(sum(opening), 0) AS opening_amt,
    coalesce(sum(closing) FILTER (opening IS NULL), 0) AS gained_amt,
    coalesce(sum(closing - opening) FILTER (closing > opening), 0) AS grown_amt,
    coalesce(sum(closing - opening) FILTER (closing < opening), 0) AS shrunk_amt,
    coalesce(sum(-opening) FILTER (closing IS NULL), 0) AS lost_amt,
    coalesce(sum(closing), 0) AS closing_amt
FROM $calendar_months
LEFT JOIN pairs USING (m)
WHERE m > (SELECT min(month_start) FROM dim_date)
GROUP BY m
