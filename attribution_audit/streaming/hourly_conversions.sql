-- Conversion counts per hour and partner.
-- uses: credited_conversions
SELECT
    date_trunc('hour', event_time) AS hour_start, os, event_name, partner,
    count(*) AS deliveries,
    count(*) FILTER (event_time < install_time + INTERVAL 720 HOUR) AS in_window,
    count(*) FILTER (country_code = 'RU') AS from_ru
FROM credited_conversions
WHERE event_time IS NOT NULL
GROUP BY ALL
