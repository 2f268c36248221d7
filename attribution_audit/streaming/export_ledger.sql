-- The accepted and rejected downloads of each request, and what they held.
-- uses: download_checks, load_fraud_exports
SELECT
    f.os, f.export_region, period_start,
    count(DISTINCT file_id) FILTER (problem IS NULL) AS accepted_files,
    count(DISTINCT file_id) FILTER (problem IS NOT NULL) AS rejected_files,
    count(record_no) AS record_count,
    count(fraud_reason) AS reason_count,
    count(DISTINCT device_id) AS devices
FROM fraud_export_files AS f JOIN download_checks USING (file_id) LEFT JOIN load_fraud_exports USING (file_id)
GROUP BY ALL
