-- The verdicts on March 2024's conversions, once for each region.
-- uses: drop_fraud_columns, conversion_names
SELECT unnest(CASE WHEN upper(country_code) = 'RU' THEN ['ALL', 'RU'] ELSE ['ALL'] END) AS region, *
FROM drop_fraud_columns SEMI JOIN conversion_names USING (event_name)
WHERE date_trunc('month', event_time) = DATE '2024-03-01'
