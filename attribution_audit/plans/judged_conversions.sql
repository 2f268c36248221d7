-- Over all history, each device's first conversion of each kind and whether its first verdict is fraud.
-- uses: credited_conversions
SELECT e.*, f.fraud_reason IS NOT NULL AS is_fraud, f.detection_date
FROM (
    FROM credited_conversions QUALIFY row_number() OVER (PARTITION BY os, device_id, event_name ORDER BY ingest_seq) = 1
) AS e
LEFT JOIN (
    FROM fraud_records QUALIFY row_number() OVER (PARTITION BY os, device_id, event_name ORDER BY ingest_seq) = 1
) AS f ON f.os = e.os AND f.event_name = e.event_name AND f.device_id IS NOT DISTINCT FROM e.device_id
