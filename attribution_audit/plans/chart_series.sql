-- The summary as two bars and a line per partner.
-- uses: partner_summary
SELECT
    region, model, os, event_name, partner, position,
    unnest(['Fraud', 'Non-Fraud', 'Fraud %']) AS series,
    unnest([fraud, clean, fraud_pct]) AS value
FROM partner_summary
