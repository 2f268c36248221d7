-- The downloaded records with every verdict column.
-- uses: download_values
PIVOT download_values
ON column_name IN (
    'device_id', 'attributed_touch_time', 'install_time', 'event_time', 'event_name', 'country_code', 'fraud_reason',
    'detection_date', 'rejected_reason', 'rejected_reason_value', 'partner', 'media_source', 'campaign', 'site_id',
    'match_type'
)
USING max(value)
GROUP BY file_id, record_no, os, export_region
