-- The devices of each weekly cohort that convert within each age.
-- uses: fill_partner, conversion_names
WITH installs AS (
    SELECT os, device_id, partner, install_time AS installed_at
    FROM fill_partner
    WHERE install_time IS NOT NULL AND device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY os, device_id ORDER BY install_time, ingest_seq) = 1
)
SELECT
    os, i.partner, date_trunc('week', installed_at)::DATE AS cohort_week, event_name,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT device_id) FILTER (event_time < installed_at + INTERVAL 24 HOUR) AS within_1d,
    count(DISTINCT device_id) FILTER (event_time < installed_at + INTERVAL 168 HOUR) AS within_7d,
    count(DISTINCT device_id) FILTER (event_time < installed_at + INTERVAL 720 HOUR) AS within_30d,
    count(DISTINCT device_id) FILTER (event_time IS NOT NULL) AS ever
FROM (SELECT *, unnest((SELECT list(event_name) FROM conversion_names)) AS event_name FROM installs) AS i
LEFT JOIN (FROM inapp_events WHERE install_time IS NOT NULL) USING (os, device_id, event_name)
GROUP BY ALL
