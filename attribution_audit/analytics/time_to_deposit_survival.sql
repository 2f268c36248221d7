-- Each network's Kaplan-Meier curve of days to a first deposit, observed until 11 April 2024.
WITH devices AS (
    SELECT
        os, media_source, install_time,
        min(event_time) FILTER (event_name = 'ftd1' AND event_time < TIMESTAMP '2024-04-11') OVER device AS deposited_at
    FROM inapp_events
    WHERE install_time < TIMESTAMP '2024-04-11' AND device_id IS NOT NULL
    WINDOW device AS (PARTITION BY os, device_id)
    QUALIFY row_number() OVER (device ORDER BY install_time, ingest_seq) = 1
),
leaving AS (
    SELECT
        os, media_source,
        greatest((epoch_us(coalesce(deposited_at, TIMESTAMP '2024-04-11')) - epoch_us(install_time)) // 86400000000, 0)
            AS day_no,
        count(deposited_at) AS converted,
        count(*) - count(deposited_at) AS censored
    FROM devices
    GROUP BY ALL
)
SELECT *, product(1 - converted / at_risk) OVER (PARTITION BY os, media_source ORDER BY day_no) AS survival
FROM (
    SELECT
        os, media_source, day_no,
        sum(converted + censored) OVER (PARTITION BY os, media_source ORDER BY day_no DESC)::BIGINT AS at_risk,
        converted, censored
    FROM leaving
)
