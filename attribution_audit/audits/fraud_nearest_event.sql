-- Each verdict with the closest event of its device and name within a day.
SELECT
    f.ingest_seq AS fraud_seq,
    e.ingest_seq AS event_seq,
    (epoch_us(f.event_time) - epoch_us(e.event_time)) / 1e6 AS offset_seconds,
    CASE WHEN e.ingest_seq IS NOT NULL THEN e.partner IS NOT DISTINCT FROM f.partner END AS same_partner
FROM fraud_records AS f
LEFT JOIN inapp_events AS e
    ON e.os = f.os AND e.event_name = f.event_name AND e.device_id IS NOT DISTINCT FROM f.device_id
    AND e.event_time BETWEEN f.event_time - INTERVAL 24 HOUR AND f.event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY f.ingest_seq ORDER BY abs(offset_seconds), e.ingest_seq) = 1
