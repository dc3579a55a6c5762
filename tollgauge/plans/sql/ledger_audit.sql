-- The ledger entries with a finding, each with the first that applies.
SELECT
    ledger_id,
    bill_id,
    kind AS anomaly_type,
    amount_impact,
    CASE
        WHEN entry.customer_id IS NULL OR entry.bill_month IS NULL THEN 'INCOMPLETE'
        WHEN kind IS NULL OR amount_impact IS NULL THEN 'INCOMPLETE'
        WHEN entry.bill_id IS NULL THEN NULL
        WHEN line.bill_id IS NULL THEN 'UNKNOWN_LINE'
        WHEN line.customer_id IS DISTINCT FROM entry.customer_id THEN 'WRONG_LINE'
        WHEN last_day(line.bill_month) IS DISTINCT FROM last_day(entry.bill_month) THEN 'WRONG_LINE'
        WHEN row_number() OVER alike > 1 THEN 'REPEATED'
    END AS finding
FROM (SELECT *, upper(trim(anomaly_type, ' ')) AS kind FROM anomaly_ledger) AS entry
LEFT JOIN fact_billing AS line USING (bill_id)
WINDOW alike AS (PARTITION BY bill_id, kind, amount_impact ORDER BY ledger_id)
QUALIFY finding IS NOT NULL
