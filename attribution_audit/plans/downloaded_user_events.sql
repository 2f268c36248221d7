-- Each variant's unique converting devices with their first verdict in the raw downloads.
-- uses: first_conversion_per_device, period_download_records
SELECT e.*, fraud_reason, rejected_reason_value
FROM first_conversion_per_device AS e
LEFT JOIN (
    FROM period_download_records
    QUALIFY row_number() OVER (PARTITION BY region, os, event_name, device_id ORDER BY file_id, record_no) = 1
) AS f
    ON f.region = e.region AND f.os = e.os AND f.event_name = e.event_name
    AND f.device_id IS NOT DISTINCT FROM e.device_id
