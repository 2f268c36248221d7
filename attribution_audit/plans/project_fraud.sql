-- The verdict columns that can reach the device table.
SELECT
    os, device_id, attributed_touch_time, install_time, fraud_reason, event_name, detection_date, rejected_reason_value
FROM fraud_records
