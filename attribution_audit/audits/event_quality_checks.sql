-- The failures of each rule on each platform.
-- uses: scan_event_shards, conversion_names
WITH checks AS (
    SELECT os, ingest_seq, unnest(map_entries(MAP {
        'blank_device': regexp_full_match(coalesce(device_id, ''), '[0-]*'),
        'missing_time': install_time IS NULL OR event_time IS NULL,
        'event_before_install': event_time < install_time,
        'install_before_touch': install_time < attributed_touch_time,
        'bad_shard': shard_date IS NULL,
        'event_after_shard': event_time::DATE > shard_date,
        'bad_country': NOT regexp_full_match(coalesce(country_code, ''), '[A-Z]{2}'),
        'near_miss_name': event_name NOT IN (SELECT event_name FROM conversion_names)
            AND lower(trim(event_name, ' ')) IN (SELECT lower(event_name) FROM conversion_names)
    })) AS result
    FROM scan_event_shards
)
SELECT
    os, result.key AS rule_name,
    count(*) AS checked_rows,
    count(*) FILTER (result.value) AS failed_rows,
    min(ingest_seq) FILTER (result.value) AS first_seq
FROM checks
GROUP BY ALL
