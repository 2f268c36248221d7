-- The verdicts without their personal and technical columns.
SELECT
    ingest_seq, os, device_id, attributed_touch_time, install_time, event_time, event_name, country_code, fraud_reason,
    detection_date, rejected_reason, rejected_reason_value, partner, media_source, campaign, site_id, match_type
FROM fraud_records
