-- The overlapping hours in which most of a site's registering devices were fast.
SELECT
    site_id,
    time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
    count(DISTINCT [os, device_id]) AS devices,
    count(DISTINCT [os, device_id])
        FILTER (event_time >= install_time AND event_time < install_time + INTERVAL 60 SECOND) AS fast_devices
FROM (SELECT unnest([0, 15, 30, 45]) AS minutes_back, * FROM inapp_events)
WHERE event_name = 'conversionStep_[registration]_success'
    AND site_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING fast_devices >= 3 AND 2 * fast_devices > devices
