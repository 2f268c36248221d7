-- The rows of each platform and shard day.
-- uses: scan_event_shards, conversion_names
SELECT
    os, shard_date,
    count(*) AS row_count,
    count(label) AS conversion_rows,
    count(DISTINCT shard_suffix) AS suffixes,
    min(ingest_seq) AS first_seq,
    max(ingest_seq) AS last_seq
FROM scan_event_shards LEFT JOIN conversion_names USING (event_name)
GROUP BY ALL
