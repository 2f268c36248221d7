-- The partner counts with each country as the home region.
-- uses: report_variants, fraud_export_scope
WITH firsts AS (
    FROM report_variants
    WHERE region = 'ALL' AND regexp_full_match(country_code, '[A-Z]{2}')
    QUALIFY row_number() OVER (PARTITION BY country_code, model, os, event_name, device_id ORDER BY ingest_seq) = 1
),
verdicts AS (
    FROM fraud_export_scope
    WHERE region = 'ALL'
    QUALIFY row_number() OVER (PARTITION BY upper(country_code), os, event_name, device_id ORDER BY ingest_seq) = 1
)
SELECT
    e.country_code, e.model, e.os, e.event_name, e.partner,
    count(fraud_reason) AS fraud,
    count(*) FILTER (rejected_reason_value = 'organic') AS organic_fraud,
    count(*) FILTER (fraud_reason IS NULL) AS clean,
    count(*) AS total,
    round(count(fraud_reason) / (count(*) + 1e-4), 4) * 100 AS fraud_pct
FROM firsts AS e
LEFT JOIN verdicts AS f
    ON upper(f.country_code) = e.country_code AND f.os = e.os AND f.event_name = e.event_name
    AND f.device_id IS NOT DISTINCT FROM e.device_id
WHERE e.partner IS NOT NULL
GROUP BY ALL
