-- The streaks of equal verdicts per device and conversion.
-- uses: conversion_names
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY os, event_name, device_id ORDER BY ingest_seq) - row_number() OVER (
            PARTITION BY os, event_name, device_id, fraud_reason, rejected_reason_value ORDER BY ingest_seq
        ) AS streak
    FROM fraud_records SEMI JOIN conversion_names USING (event_name)
),
streaks AS (
    SELECT
        os, event_name, device_id, fraud_reason, rejected_reason_value, streak,
        min(ingest_seq) AS from_seq, count(*) AS record_count, min(detection_date) AS first_detected
    FROM numbered
    GROUP BY ALL
)
SELECT
    os, event_name, device_id,
    row_number() OVER history AS version_no,
    fraud_reason, rejected_reason_value, from_seq,
    lead(from_seq) OVER history AS until_seq,
    until_seq IS NULL AS is_current,
    record_count, first_detected
FROM streaks
WINDOW history AS (PARTITION BY os, event_name, device_id ORDER BY from_seq)
