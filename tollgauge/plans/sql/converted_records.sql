-- Network records with their day and units in the usage table's types.
SELECT
    *,
    CASE
        WHEN usage_date >= 0 AND usage_date < epoch_ms(TIMESTAMP '10000-01-01')
            THEN epoch_ms(usage_date)::DATE
    END AS day,
    try_cast(units::VARCHAR AS DECIMAL(10, 3)) AS quantity
FROM usage_feed
