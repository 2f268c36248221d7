-- The summaries of all conversions side by side.
-- uses: partner_summary, conversion_names
PIVOT (FROM partner_summary JOIN conversion_names USING (event_name))
ON label IN ('ftd1', 'ftd2', 'std1', 'dep300', 'reg')
USING
    max(fraud) AS fraud, max(organic_fraud) AS organic_fraud, max(clean) AS clean, max(total) AS total,
    max(fraud_pct) AS fraud_pct, max(organic_fraud_pct) AS organic_fraud_pct
GROUP BY region, model, os, partner
