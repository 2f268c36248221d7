-- The counts with their guarded rates.
-- uses: partner_counts
SELECT
    *,
    round(fraud / (total + 1e-4), 4) * 100 AS fraud_pct,
    round(organic_fraud / (total + 1e-4), 4) * 100 AS organic_fraud_pct
FROM partner_counts
