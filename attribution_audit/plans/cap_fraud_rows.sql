-- The first 10,000 verdicts of each region and platform.
-- uses: fraud_export_scope
SELECT
    region, os, ingest_seq, device_id, event_name, fraud_reason,
    row_number() OVER (PARTITION BY region, os ORDER BY ingest_seq) AS position,
    count(*) OVER (PARTITION BY region, os) AS available,
    available > 10000 AS truncated
FROM fraud_export_scope
QUALIFY position <= 10000
