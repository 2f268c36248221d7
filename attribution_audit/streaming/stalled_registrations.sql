-- The registered devices whose window closed by 11 April 2024 without a first deposit.
-- uses: fill_partner
WITH registered AS (
    SELECT os, device_id, partner, install_time + INTERVAL 720 HOUR AS deadline
    FROM fill_partner
    WHERE event_name = 'conversionStep_[registration]_success' AND device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY os, device_id ORDER BY ingest_seq) = 1
)
SELECT registered.*, min(event_time) AS late_ftd1_time
FROM registered LEFT JOIN (FROM inapp_events WHERE event_name = 'ftd1') USING (os, device_id)
WHERE deadline <= TIMESTAMP '2024-04-11'
GROUP BY ALL
HAVING count(*) FILTER (event_time < deadline) = 0
