-- The money on fraudulent payments.
-- uses: conversion_names
WITH payments AS (
    SELECT *, regexp_full_match(event_revenue, '-?[0-9]{1,12}(\.[0-9]{1,2})?') AS readable
    FROM fraud_records SEMI JOIN conversion_names USING (event_name)
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY os, device_id, event_name, event_time ORDER BY ingest_seq) = 1
)
SELECT
    date_trunc('month', event_time)::DATE AS event_month,
    os,
    if(partner IS NULL AND ends_with(media_source, '_int'), media_source, partner) AS partner,
    upper(event_revenue_currency) AS currency,
    count(*) AS payments,
    count(*) FILTER (NOT readable) AS unreadable,
    sum(if(readable, event_revenue, '0')::DECIMAL(38, 2)) AS revenue
FROM payments
WHERE fraud_reason IS NOT NULL AND event_revenue IS NOT NULL
GROUP BY ALL
