-- The usage table after the rated feed has replaced and added events.
SELECT *, if(usage_id IN (SELECT usage_id FROM fact_usage), 'UPDATED', 'INSERTED') AS origin
FROM $rate_usage
UNION ALL
SELECT DISTINCT *, 'KEPT'
FROM fact_usage
WHERE usage_id NOT IN (SELECT usage_id FROM usage_feed)
