-- The handsets with three or more new device ids within a day.
-- uses: flagged_devices
WITH appearances AS (
    SELECT imei, os, device_id, min(install_time) AS appeared_at
    FROM inapp_events
    WHERE install_time IS NOT NULL
        AND NOT regexp_full_match(imei, '[0-]*') AND NOT regexp_full_match(device_id, '[0-]*')
    GROUP BY ALL
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM appearances AS b
        WHERE b.imei = a.imei AND b.appeared_at >= a.appeared_at AND b.appeared_at < a.appeared_at + INTERVAL 24 HOUR
    ) AS in_day
    FROM appearances AS a
)
SELECT
    imei,
    count(*) AS devices,
    count(is_flagged) AS flagged_devices,
    max(in_day) AS peak_devices,
    first(appeared_at ORDER BY in_day DESC, appeared_at) AS peak_start
FROM counted LEFT JOIN flagged_devices USING (os, device_id)
GROUP BY ALL
HAVING peak_devices >= 3
