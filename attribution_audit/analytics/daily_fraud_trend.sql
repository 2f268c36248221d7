-- Each partner's daily fraud with its last week and its baseline.
-- uses: judged_conversions
WITH daily AS (
    SELECT os, partner, event_time::DATE AS event_day, count(*) AS total, count(*) FILTER (is_fraud) AS fraud
    FROM judged_conversions
    WHERE partner IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, fraud >= 5 AND total_base > 0 AND fraud * total_base > 2 * fraud_base * total AS spike
FROM (
    SELECT
        d.*,
        sum(if(d.event_day - past.event_day BETWEEN 0 AND 6, past.total, 0))::BIGINT AS total_7d,
        sum(if(d.event_day - past.event_day BETWEEN 0 AND 6, past.fraud, 0))::BIGINT AS fraud_7d,
        sum(if(d.event_day - past.event_day BETWEEN 1 AND 28, past.total, 0))::BIGINT AS total_base,
        sum(if(d.event_day - past.event_day BETWEEN 1 AND 28, past.fraud, 0))::BIGINT AS fraud_base
    FROM daily AS d JOIN daily AS past USING (os, partner)
    GROUP BY ALL
)
