-- The first place of each normalised name in each download's header.
-- uses: download_fields
SELECT file_id, replace(lower(value), ' ', '_') AS column_name, min(place) AS place
FROM download_fields
WHERE record_no = 0
GROUP BY ALL
