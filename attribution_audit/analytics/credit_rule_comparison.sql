-- Each partner's credits under four rules.
-- uses: report_variants, attribute_conversions
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (rivals ORDER BY ingest_seq) AS arrival_rank,
        row_number() OVER (rivals ORDER BY event_time NULLS LAST, ingest_seq) AS time_rank,
        row_number() OVER (rivals ORDER BY attributed_touch_time DESC NULLS LAST, ingest_seq) AS touch_rank,
        count(DISTINCT [partner]) OVER rivals AS claimants,
        count(*) OVER (PARTITION BY region, model, os, event_name, device_id, partner) AS own_rows
    FROM report_variants SEMI JOIN attribute_conversions USING (ingest_seq)
    WINDOW rivals AS (PARTITION BY region, model, os, event_name, device_id)
)
SELECT
    region, model, os, event_name, partner,
    count(*) FILTER (arrival_rank = 1) AS by_arrival,
    count(*) FILTER (time_rank = 1) AS by_event_time,
    count(*) FILTER (touch_rank = 1) AS by_last_touch,
    sum(1 / claimants / own_rows) AS shared_evenly
FROM ranked
GROUP BY ALL
