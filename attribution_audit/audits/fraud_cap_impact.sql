-- Fraud under the whole feed against fraud under each cut of it.
-- uses: cap_fraud_rows, segment_all
WITH capped AS (
    FROM (SELECT unnest([100, 1000, 10000]) AS row_cap, * FROM cap_fraud_rows)
    WHERE position <= row_cap
    QUALIFY row_number() OVER (PARTITION BY row_cap, region, os, event_name, device_id ORDER BY ingest_seq) = 1
)
SELECT
    e.row_cap::BIGINT AS row_cap, e.region, e.model, e.os, e.event_name,
    count(*) AS total,
    count(e.fraud_reason) AS fraud_full,
    count(c.fraud_reason) AS fraud_capped,
    count(e.fraud_reason) - count(c.fraud_reason) AS fraud_hidden,
    count(DISTINCT e.partner) FILTER (e.fraud_reason IS NOT NULL AND c.fraud_reason IS NULL) AS partners_affected
FROM (SELECT unnest([100, 1000, 10000]) AS row_cap, * FROM segment_all) AS e
LEFT JOIN capped AS c
    ON c.row_cap = e.row_cap AND c.region = e.region AND c.os = e.os AND c.event_name = e.event_name
    AND c.device_id IS NOT DISTINCT FROM e.device_id
GROUP BY ALL
