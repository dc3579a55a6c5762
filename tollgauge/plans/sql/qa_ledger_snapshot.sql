-- Ledger entries per type.
SELECT upper(trim(anomaly_type, ' ')) AS anomaly_type, count(*) AS faults
FROM anomaly_ledger
WHERE anomaly_type IS NOT NULL
GROUP BY 1
ORDER BY faults DESC, 1
