-- Each variant's unique converting devices with their verdicts.
-- uses: report_variants, first_conversion_per_device, first_fraud_per_device
SELECT
    e.region, e.model, e.os,
    e.* EXCLUDE (region, model, os, shard_suffix),
    f.attributed_touch_time AS fraud_attributed_touch_time,
    f.install_time AS fraud_install_time,
    f.fraud_reason,
    f.event_name AS fraud_event_name,
    f.detection_date,
    f.rejected_reason_value
FROM (FROM report_variants SEMI JOIN first_conversion_per_device USING (region, model, ingest_seq)) AS e
LEFT JOIN first_fraud_per_device AS f
    ON f.region = e.region AND f.os = e.os AND f.event_name = e.event_name
    AND f.device_id IS NOT DISTINCT FROM e.device_id
