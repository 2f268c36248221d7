-- The conversions that each partner loses to each other one.
-- uses: attribute_conversions
WITH contested AS (
    SELECT *, first_value(partner) OVER arrivals AS winner, first_value(event_time) OVER arrivals AS winning_time
    FROM attribute_conversions
    WINDOW arrivals AS (PARTITION BY region, model, os, event_name, device_id ORDER BY ingest_seq)
)
SELECT
    region, model, os, winner, partner AS loser,
    count(DISTINCT [event_name, device_id]) AS conversions,
    count(DISTINCT [device_id]) AS devices,
    count(DISTINCT [event_name, device_id]) FILTER (event_time < winning_time) AS loser_earlier
FROM contested
WHERE partner IS NOT NULL AND partner IS DISTINCT FROM winner
GROUP BY ALL
