-- Each network's distribution of seconds from click to install.
WITH installs AS (
    SELECT DISTINCT os, media_source, device_id, attributed_touch_time, install_time
    FROM inapp_events
    WHERE attributed_touch_type = 'click' AND attributed_touch_time IS NOT NULL AND install_time IS NOT NULL
),
lags AS (
    SELECT
        os, media_source,
        (epoch_us(install_time) - epoch_us(attributed_touch_time)) / 1e6 AS delay,
        100 * count(*) OVER (network ORDER BY delay) // count(*) OVER network AS percent_reached
    FROM installs
    WINDOW network AS (PARTITION BY os, media_source)
)
SELECT
    os, media_source,
    count(*) AS installs,
    count(*) FILTER (delay < 0) AS negative,
    count(*) FILTER (delay >= 0 AND delay < 10) AS under_10s,
    count(*) FILTER (delay > 86400) AS over_1d,
    min(delay) FILTER (percent_reached >= 10) AS p10,
    min(delay) FILTER (percent_reached >= 50) AS p50,
    min(delay) FILTER (percent_reached >= 90) AS p90
FROM lags
GROUP BY ALL
