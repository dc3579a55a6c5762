-- The customer-months whose charges change when the feed is merged.
SELECT
    customer_id,
    date_trunc('month', usage_date)::DATE AS m,
    coalesce(sum(expected_charge) FILTER (origin IS NULL), 0) AS before_amt,
    coalesce(sum(expected_charge) FILTER (origin IS NOT NULL), 0) AS after_amt,
    after_amt - before_amt AS adjustment_amt
FROM (SELECT DISTINCT * FROM fact_usage UNION ALL BY NAME FROM $merge_usage_feed)
WHERE customer_id IS NOT NULL AND usage_date IS NOT NULL
GROUP BY customer_id, m
HAVING adjustment_amt <> 0
