-- The devices that register, make a first deposit and make a second, in that order.
-- uses: fill_partner, flagged_devices
WITH registered AS (
    SELECT os, device_id, partner, event_time AS registered_at, event_time + INTERVAL 720 HOUR AS deadline
    FROM fill_partner
    WHERE event_name = 'conversionStep_[registration]_success' AND event_time IS NOT NULL AND device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY os, device_id ORDER BY event_time, ingest_seq) = 1
),
deposited AS (
    SELECT *, (
        SELECT min(event_time) FROM inapp_events AS e
        WHERE e.os = r.os AND e.device_id = r.device_id AND event_name = 'ftd1'
            AND event_time >= registered_at AND event_time < deadline
    ) AS deposited_at
    FROM registered AS r
),
followed AS (
    SELECT *, EXISTS (
        FROM inapp_events AS e
        WHERE e.os = d.os AND e.device_id = d.device_id AND event_name = 'std1'
            AND event_time >= deposited_at AND event_time < deadline
    ) AS deposited_again
    FROM deposited AS d
)
SELECT
    os, partner, is_flagged IS NOT NULL AS flagged,
    count(*) AS registered,
    count(deposited_at) AS reached_ftd1,
    count(*) FILTER (deposited_again) AS reached_std1,
    avg(epoch_us(deposited_at) - epoch_us(registered_at)) / 3600e6 AS mean_hours_to_ftd1
FROM followed LEFT JOIN flagged_devices USING (os, device_id)
GROUP BY ALL
