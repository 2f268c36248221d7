-- The fraud verdicts for which a variant counts no conversion.
-- uses: first_fraud_per_device, user_events
SELECT
    region, model, os, event_name, device_id, ingest_seq, fraud_reason,
    CASE
        WHEN EXISTS (
            FROM inapp_events AS e
            WHERE e.os = f.os AND e.device_id IS NOT DISTINCT FROM f.device_id AND e.event_name = f.event_name
        ) THEN 'filtered_out'
        WHEN EXISTS (FROM inapp_events AS e WHERE e.os = f.os AND e.device_id IS NOT DISTINCT FROM f.device_id)
            THEN 'event_missing'
        ELSE 'device_unknown'
    END AS cause
FROM (SELECT unnest(['NEW', 'OLD']) AS model, * FROM first_fraud_per_device WHERE fraud_reason IS NOT NULL) AS f
WHERE NOT EXISTS (
    FROM user_events AS u
    WHERE u.region = f.region AND u.model = f.model AND u.os = f.os AND u.event_name = f.event_name
        AND u.device_id IS NOT DISTINCT FROM f.device_id
)
