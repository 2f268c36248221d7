-- Clean conversions of devices that have another, fraudulent one.
-- uses: segment_clean, user_events
SELECT
    region, model, os, c.event_name, device_id, c.partner,
    string_agg(f.event_name, ',' ORDER BY f.event_name) AS flagged_events,
    min(f.detection_date) AS first_detected,
    bool_or(f.partner IS NOT DISTINCT FROM c.partner) AS same_partner
FROM segment_clean AS c JOIN user_events AS f USING (region, model, os, device_id)
WHERE f.fraud_reason IS NOT NULL AND NOT regexp_full_match(device_id, '[0-]*')
GROUP BY ALL
