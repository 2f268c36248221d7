-- The conversion records of March 2024's downloads, with the region that each file was requested for.
-- uses: load_fraud_exports, conversion_names
SELECT upper(export_region) AS region, *
FROM load_fraud_exports SEMI JOIN conversion_names USING (event_name)
WHERE export_region IN ('ru', 'all') AND file_id IN (
    SELECT file_id FROM fraud_export_files WHERE period_start = DATE '2024-03-01' AND period_end = DATE '2024-03-31'
)
