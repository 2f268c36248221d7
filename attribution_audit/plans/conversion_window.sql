-- The conversions inside their install's 30-day window.
-- uses: filter_conversions
SELECT * FROM filter_conversions WHERE event_time < install_time + INTERVAL 720 HOUR
