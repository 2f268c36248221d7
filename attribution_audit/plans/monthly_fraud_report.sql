-- The summary of March 2024 with fraud taken from the raw downloads.
-- uses: partner_event_grid, downloaded_user_events
WITH counts AS (
    SELECT
        region, model, os, event_name, partner,
        count(fraud_reason) AS fraud,
        count(*) FILTER (rejected_reason_value = 'organic') AS organic_fraud,
        count(ingest_seq) - count(fraud_reason) AS clean,
        count(ingest_seq) AS total
    FROM partner_event_grid LEFT JOIN downloaded_user_events USING (region, model, os, event_name, partner)
    GROUP BY ALL
)
SELECT
    DATE '2024-03-01' AS period_start,
    DATE '2024-03-31' AS period_end,
    *,
    round(fraud / (total + 1e-4), 4) * 100 AS fraud_pct,
    round(organic_fraud / (total + 1e-4), 4) * 100 AS organic_fraud_pct,
    row_number() OVER (PARTITION BY region, model, os, event_name ORDER BY total DESC, partner) AS position
FROM counts
