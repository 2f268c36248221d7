-- The downloaded records' times, typed and in Moscow time.
-- uses: download_values, load_fraud_exports
WITH parsed AS (
    SELECT
        file_id, record_no, column_name, value,
        try_cast(value AS TIMESTAMP) AS lenient,
        left(strftime(lenient, '%Y-%m-%d %H:%M:%S'), if(column_name = 'detection_date', 10, 19)) AS rewritten,
        CASE WHEN rewritten = value THEN lenient END AS written,
        CASE
            WHEN time_zone = 'UTC' AND column_name <> 'detection_date'
                THEN timezone('Europe/Moscow', timezone('UTC', written))
            ELSE written
        END AS moment
    FROM download_values JOIN fraud_export_files USING (file_id)
    WHERE column_name IN ('attributed_touch_time', 'install_time', 'event_time', 'detection_date')
),
records AS (
    SELECT
        file_id, record_no,
        max(moment) FILTER (column_name = 'attributed_touch_time') AS attributed_touch_time,
        max(moment) FILTER (column_name = 'install_time') AS install_time,
        max(moment) FILTER (column_name = 'event_time') AS event_time,
        max(moment::DATE) FILTER (column_name = 'detection_date') AS detection_date,
        count(value) - count(moment) AS malformed
    FROM load_fraud_exports LEFT JOIN parsed USING (file_id, record_no)
    GROUP BY file_id, record_no
)
SELECT records.*, coalesce(event_time::DATE BETWEEN period_start AND period_end, false) AS in_period
FROM records JOIN fraud_export_files USING (file_id)
