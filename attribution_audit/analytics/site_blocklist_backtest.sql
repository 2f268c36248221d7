-- The first day on which each site's known fraud reached each threshold, and its conversions from later installs.
-- uses: judged_conversions
WITH kept AS (FROM judged_conversions WHERE site_id IS NOT NULL AND event_time IS NOT NULL),
standing AS (
    SELECT
        site_id, day,
        count(*) FILTER (is_fraud AND detection_date <= day) AS known_fraud, count(*) AS seen_rows
    FROM (SELECT DISTINCT site_id, unnest([event_time::DATE, detection_date]) AS day FROM kept)
    JOIN kept USING (site_id)
    WHERE event_time::DATE <= day
    GROUP BY ALL
),
blocks AS (
    SELECT threshold_pct, site_id, day AS blocked_on, known_fraud, seen_rows
    FROM (SELECT *, unnest([10, 25, 50])::BIGINT AS threshold_pct FROM standing)
    WHERE known_fraud >= 5 AND 100 * known_fraud >= threshold_pct * seen_rows
    QUALIFY row_number() OVER (PARTITION BY threshold_pct, site_id ORDER BY day) = 1
)
SELECT
    blocks.*,
    count(*) FILTER (install_time::DATE > blocked_on AND is_fraud) AS fraud_avoided,
    count(*) FILTER (install_time::DATE > blocked_on AND NOT is_fraud) AS clean_lost
FROM blocks JOIN kept USING (site_id)
GROUP BY ALL
