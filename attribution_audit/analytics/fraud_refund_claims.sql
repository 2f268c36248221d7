-- The cost of each partner's devices, and of those in dispute.
-- uses: segment_all
WITH devices AS (
    SELECT
        *,
        count(fraud_reason) OVER device > 0 AS disputed,
        CASE WHEN isfinite(cost_value) AND cost_value >= 0 THEN cost_value END AS price
    FROM segment_all
    WINDOW device AS (PARTITION BY region, model, os, partner, device_id)
    QUALIFY ingest_seq = min(ingest_seq) OVER device
)
SELECT
    region, model, os, partner, upper(cost_currency) AS currency,
    count(*) AS devices,
    count(*) FILTER (disputed) AS disputed_devices,
    count(*) FILTER (price IS NULL) AS unpriced_devices,
    coalesce(sum(price), 0) AS cost_total,
    coalesce(sum(price) FILTER (disputed), 0) AS cost_disputed
FROM devices
GROUP BY ALL
