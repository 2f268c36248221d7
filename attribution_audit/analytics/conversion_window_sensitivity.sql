-- Each partner's NEW devices under seven conversion windows.
-- uses: regional_conversions, first_fraud_per_device
WITH firsts AS (
    FROM (SELECT unnest([1, 3, 7, 14, 30, 60, 90])::BIGINT AS window_days, * FROM regional_conversions)
    WHERE date_trunc('month', event_time) = DATE '2024-03-01' AND event_time < install_time + to_hours(24 * window_days)
    QUALIFY row_number() OVER (PARTITION BY window_days, region, os, event_name, device_id ORDER BY ingest_seq) = 1
)
SELECT window_days, e.region, e.os, e.event_name, partner, count(*) AS total, count(fraud_reason) AS fraud
FROM firsts AS e
LEFT JOIN first_fraud_per_device AS f
    ON f.region = e.region AND f.os = e.os AND f.event_name = e.event_name
    AND f.device_id IS NOT DISTINCT FROM e.device_id
WHERE partner IS NOT NULL
GROUP BY ALL
