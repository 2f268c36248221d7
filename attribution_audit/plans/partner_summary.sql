-- The counts and rates, ranked within each slice.
-- uses: partner_fraud_rates
SELECT *, row_number() OVER (PARTITION BY region, model, os, event_name ORDER BY total DESC, partner) AS position
FROM partner_fraud_rates
