-- Every field of every download, unquoted. Record 0 is the header.
WITH documents AS (
    SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"?|[^"\r\n])+') AS lines
    FROM fraud_export_files
),
records AS (
    SELECT
        file_id,
        generate_subscripts(lines, 1) - 1 AS record_no,
        regexp_extract_all(',' || unnest(lines), ',((?:"[^"]*"?|[^",])*)', 1) AS fields
    FROM documents
)
SELECT
    file_id, record_no, place,
    CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field[2:], '"$', ''), '""', '"') ELSE field END AS value
FROM (SELECT file_id, record_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM records)
