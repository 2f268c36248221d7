-- The pairs of a conversion and a fraud verdict within five minutes on one device.
-- uses: credited_conversions
SELECT
    e.ingest_seq AS event_seq,
    f.ingest_seq AS fraud_seq,
    os, device_id, event_name, e.event_time, e.partner, fraud_reason
FROM credited_conversions AS e JOIN fraud_records AS f USING (os, device_id, event_name)
WHERE fraud_reason IS NOT NULL AND NOT regexp_full_match(device_id, '[0-]*')
    AND abs(epoch_us(e.event_time) - epoch_us(f.event_time)) <= 300000000
