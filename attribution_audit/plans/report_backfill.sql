-- The summary of every month that a run asks for.
-- uses: monthly_conversions, monthly_devices, conversion_names
WITH grid AS (
    SELECT *, unnest((SELECT list(event_name) FROM conversion_names)) AS event_name
    FROM (SELECT DISTINCT period_start, region, model, os, partner FROM monthly_conversions WHERE partner IS NOT NULL)
),
counts AS (
    SELECT
        period_start, last_day(period_start) AS period_end, region, model, os, event_name, partner,
        count(fraud_reason) AS fraud,
        count(*) FILTER (rejected_reason_value = 'organic') AS organic_fraud,
        count(ingest_seq) - count(fraud_reason) AS clean,
        count(ingest_seq) AS total
    FROM grid LEFT JOIN monthly_devices USING (period_start, region, model, os, event_name, partner)
    GROUP BY ALL
)
SELECT
    *,
    round(fraud / (total + 1e-4), 4) * 100 AS fraud_pct,
    round(organic_fraud / (total + 1e-4), 4) * 100 AS organic_fraud_pct,
    row_number() OVER (PARTITION BY period_start, region, model, os, event_name ORDER BY total DESC, partner)
        AS position
FROM counts
