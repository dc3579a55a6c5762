-- Once caught up, the stream holds what the batch job returns.
FROM $mart_daily_usage
