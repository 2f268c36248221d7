-- The status and size of each download.
-- uses: download_checks, download_fields, load_fraud_exports
WITH contents AS (
    SELECT file_id, count(*) AS records, count(fraud_reason) AS reasons FROM load_fraud_exports GROUP BY ALL
),
widths AS (
    SELECT file_id, min(width) < max(width) FILTER (record_no = 0) AS has_short
    FROM (SELECT file_id, record_no, count(*) AS width FROM download_fields GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    file_id,
    CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN records IS NULL THEN 'no_records'
        WHEN records >= 10000 THEN 'at_cap'
        WHEN has_short THEN 'short_records'
        ELSE 'ok'
    END AS status,
    CASE WHEN problem = 'missing_columns' THEN array_to_string(missing, ',') END AS missing,
    coalesce(records, 0) AS record_count,
    coalesce(reasons, 0) AS reason_count
FROM download_checks LEFT JOIN contents USING (file_id) LEFT JOIN widths USING (file_id)
