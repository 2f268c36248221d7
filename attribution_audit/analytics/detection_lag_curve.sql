-- The share of each reason's first verdicts that is known after each number of days.
-- uses: conversion_names
WITH firsts AS (
    FROM fraud_records SEMI JOIN conversion_names USING (event_name)
    QUALIFY row_number() OVER (PARTITION BY os, event_name, device_id ORDER BY ingest_seq) = 1
),
lags AS (
    SELECT os, fraud_reason, greatest(detection_date - event_time::DATE, 0) AS lag_days, count(*) AS verdicts
    FROM firsts
    WHERE fraud_reason IS NOT NULL AND event_time IS NOT NULL AND detection_date IS NOT NULL
    GROUP BY ALL
),
curve AS (
    SELECT *, sum(verdicts) OVER (reason ORDER BY lag_days) AS known, sum(verdicts) OVER reason AS total
    FROM lags
    WINDOW reason AS (PARTITION BY os, fraud_reason)
)
SELECT
    os, fraud_reason, lag_days, verdicts,
    known / total AS known_share,
    lag_days = min(lag_days) FILTER (100 * known >= 95 * total) OVER (PARTITION BY os, fraud_reason) AS is_p95
FROM curve
