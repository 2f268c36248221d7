-- Each clean credit that an earlier month's report also gave.
-- uses: monthly_devices
WITH credits AS (
    FROM monthly_devices WHERE partner IS NOT NULL AND fraud_reason IS NULL AND trim(device_id, '0-') <> ''
)
SELECT
    own.period_start, region, model, os, event_name, device_id, own.ingest_seq, own.partner,
    count(*) AS earlier_credits,
    min(earlier.period_start) AS first_period,
    arg_min(earlier.ingest_seq, earlier.period_start) AS first_seq,
    arg_min(earlier.partner, earlier.period_start) AS first_partner
FROM credits AS own JOIN credits AS earlier USING (region, model, os, event_name, device_id)
WHERE earlier.period_start < own.period_start
GROUP BY ALL
