-- The device counts of every listed partner and conversion.
-- uses: partner_event_grid, user_events
SELECT
    region, model, os, event_name, partner,
    count(fraud_reason) AS fraud,
    count(*) FILTER (rejected_reason_value = 'organic') AS organic_fraud,
    count(ingest_seq) - count(fraud_reason) AS clean,
    count(ingest_seq) AS total
FROM partner_event_grid LEFT JOIN user_events USING (region, model, os, event_name, partner)
GROUP BY ALL
