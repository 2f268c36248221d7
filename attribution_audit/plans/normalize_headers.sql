-- The header spellings of the usable downloads.
-- uses: download_fields, download_checks
SELECT value AS spelling, replace(lower(value), ' ', '_') AS column_name, count(*) AS occurrences
FROM download_fields JOIN download_checks USING (file_id)
WHERE record_no = 0 AND problem IS NULL
GROUP BY ALL
