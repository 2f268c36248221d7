-- Why each download is unusable, if it is.
-- uses: download_headers
SELECT
    file_id,
    list_filter(
        ['attributed_touch_time', 'country_code', 'detection_date', 'device_id', 'event_name', 'event_time',
            'fraud_reason', 'install_time', 'rejected_reason_value'],
        lambda needed: NOT list_contains(header, needed)
    ) AS missing,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN len(missing) = 9 THEN 'not_an_export'
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'broken_quotes'
    END AS problem
FROM fraud_export_files
LEFT JOIN (SELECT file_id, list(column_name) AS header FROM download_headers GROUP BY ALL) USING (file_id)
