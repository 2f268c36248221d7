-- The distinct conversions of March 2024's shards, once for each region.
-- uses: shard_date_range, conversion_names
SELECT unnest(CASE WHEN country_code = 'RU' THEN ['ALL', 'RU'] ELSE ['ALL'] END) AS region, *
FROM (
    SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq, shard_suffix)
    FROM shard_date_range SEMI JOIN conversion_names USING (event_name)
    GROUP BY ALL
)
