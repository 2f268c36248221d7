-- The first verdict per region, device and conversion.
-- uses: fraud_export_scope
SELECT
    region, os, event_name, device_id, ingest_seq, attributed_touch_time, install_time, fraud_reason, detection_date,
    rejected_reason_value
FROM fraud_export_scope
QUALIFY row_number() OVER (PARTITION BY region, os, event_name, device_id ORDER BY ingest_seq) = 1
