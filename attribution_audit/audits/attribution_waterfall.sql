-- What became of every event row in every variant.
-- uses: scan_event_shards, conversion_names, report_variants, user_events
WITH followed AS (
    SELECT unnest(['ALL', 'ALL', 'RU', 'RU']) AS region, unnest(['NEW', 'OLD', 'NEW', 'OLD']) AS model, *
    FROM scan_event_shards LEFT JOIN conversion_names USING (event_name)
)
SELECT
    region, model, e.os,
    CASE
        WHEN e.shard_token NOT BETWEEN '20240301' AND '20240401' THEN 'outside_shards'
        WHEN e.label IS NULL THEN 'not_conversion'
        WHEN region = 'RU' AND e.country_code IS DISTINCT FROM 'RU' THEN 'other_country'
        WHEN attributed.os IS NULL THEN 'not_attributed'
        WHEN counted.os IS NULL THEN 'repeat_device'
        WHEN counted.partner IS NULL THEN 'no_partner'
        WHEN counted.fraud_reason IS NOT NULL THEN 'fraud'
        ELSE 'clean'
    END AS outcome,
    count(*) AS row_count
FROM followed AS e
LEFT JOIN report_variants AS attributed USING (region, model, ingest_seq)
LEFT JOIN user_events AS counted USING (region, model, ingest_seq)
GROUP BY ALL
