-- Where and when each column occurs in each platform's exports.
-- uses: download_headers
WITH exports AS (
    SELECT file_id, os, fetched_at, count(*) OVER (PARTITION BY os) AS all_files
    FROM fraud_export_files
    WHERE file_id IN (SELECT file_id FROM download_headers WHERE column_name = 'device_id')
)
SELECT
    os, column_name,
    count(*) AS files_with,
    max(all_files) - count(*) AS files_without,
    min(place) AS first_place,
    max(place) AS last_place,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM exports JOIN download_headers USING (file_id)
GROUP BY ALL
