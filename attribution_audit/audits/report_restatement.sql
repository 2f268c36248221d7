-- Fraud as known on 31 March 2024 against fraud as known now.
-- uses: segment_all, fraud_export_scope
WITH closing AS (
    FROM fraud_export_scope
    WHERE detection_date <= DATE '2024-03-31'
    QUALIFY row_number() OVER (PARTITION BY region, os, event_name, device_id ORDER BY ingest_seq) = 1
)
SELECT
    e.region, e.model, e.os, e.event_name, e.partner,
    count(*) AS total,
    count(c.fraud_reason) AS fraud_at_close,
    count(e.fraud_reason) AS fraud_final,
    count(e.fraud_reason) FILTER (c.fraud_reason IS NULL) AS newly_flagged,
    count(c.fraud_reason) FILTER (e.fraud_reason IS NULL) AS cleared
FROM segment_all AS e
LEFT JOIN closing AS c
    ON c.region = e.region AND c.os = e.os AND c.event_name = e.event_name
    AND c.device_id IS NOT DISTINCT FROM e.device_id
GROUP BY ALL
HAVING newly_flagged + cleared > 0
