-- Repeated and late deliveries per platform and shard day.
-- uses: scan_event_shards, distinct_events, conversion_names
WITH deliveries AS (
    SELECT
        os, shard_date, event_time, label,
        ingest_seq NOT IN (SELECT ingest_seq FROM distinct_events) AS is_copy,
        shard_date - event_time::DATE AS delay
    FROM scan_event_shards LEFT JOIN conversion_names USING (event_name)
)
SELECT
    os, shard_date,
    count(*) AS row_count,
    count(*) FILTER (is_copy) AS copies,
    count(*) FILTER (NOT is_copy AND delay > 0) AS late_rows,
    coalesce(max(delay) FILTER (NOT is_copy AND delay > 0), 0) AS max_days_late,
    count(label) FILTER (NOT is_copy AND shard_date > date_trunc('month', event_time) + INTERVAL 1 MONTH)
        AS missed_close
FROM deliveries
GROUP BY ALL
