-- Each partner's fraud devices by reason.
-- uses: segment_fraud
SELECT
    *,
    devices / sum(devices) OVER reasons AS share,
    row_number() OVER (reasons ORDER BY devices DESC, fraud_reason) AS position
FROM (
    SELECT
        region, model, os, event_name, partner, fraud_reason,
        count(*) AS devices,
        count(*) FILTER (rejected_reason_value = 'organic') AS organic_devices
    FROM segment_fraud
    GROUP BY ALL
)
WINDOW reasons AS (PARTITION BY region, model, os, event_name, partner)
