-- Each device's first conversion of each kind over all shards.
-- uses: credited_conversions
SELECT
    os, event_name, device_id, ingest_seq, event_time, partner,
    count(*) OVER device AS deliveries,
    max(event_time) OVER device AS last_event_time
FROM credited_conversions
WINDOW device AS (PARTITION BY os, event_name, device_id)
QUALIFY ingest_seq = min(ingest_seq) OVER device
