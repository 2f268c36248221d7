-- Every value of the usable downloads under its column's name.
-- uses: download_fields, download_headers, download_checks
SELECT
    file_id, record_no, os, export_region, column_name,
    CASE WHEN value NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN value END AS value
FROM download_fields
JOIN download_headers USING (file_id, place)
JOIN download_checks USING (file_id)
JOIN fraud_export_files USING (file_id)
WHERE record_no > 0 AND problem IS NULL
