-- Each device's events grouped by gaps of over 30 minutes.
-- uses: conversion_names
WITH gaps AS (
    SELECT
        os, device_id, event_time, label,
        event_time - lag(event_time) OVER (PARTITION BY os, device_id ORDER BY event_time) > INTERVAL 30 MINUTE
            AS after_gap
    FROM inapp_events LEFT JOIN conversion_names USING (event_name)
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    os, device_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(DISTINCT label) AS conversion_kinds
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY os, device_id ORDER BY event_time) AS session_no
    FROM gaps
)
GROUP BY os, device_id, session_no
