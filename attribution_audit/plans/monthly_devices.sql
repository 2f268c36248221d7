-- Each variant's unique converting devices, with their verdicts, in every month that a run asks for.
-- uses: monthly_conversions
WITH verdicts AS (
    SELECT *
    FROM (
        SELECT
            unnest(CASE WHEN upper(country_code) = 'RU' THEN ['ALL', 'RU'] ELSE ['ALL'] END) AS region,
            date_trunc('month', event_time)::DATE AS period_start,
            *
        FROM fraud_records
    )
    QUALIFY row_number() OVER (PARTITION BY period_start, region, os, event_name, device_id ORDER BY ingest_seq) = 1
)
SELECT e.*, fraud_reason, rejected_reason_value
FROM monthly_conversions AS e
LEFT JOIN verdicts AS f
    ON f.period_start = e.period_start AND f.region = e.region AND f.os = e.os AND f.event_name = e.event_name
    AND f.device_id IS NOT DISTINCT FROM e.device_id
QUALIFY row_number() OVER (
    PARTITION BY e.period_start, e.region, e.model, e.os, e.event_name, e.device_id ORDER BY e.ingest_seq
) = 1
