-- Each device's first conversion of each kind in each variant.
-- uses: report_variants
SELECT
    region, model, os, event_name, device_id, ingest_seq, install_time, event_time, partner, media_source,
    count(*) OVER device AS candidates
FROM report_variants
WINDOW device AS (PARTITION BY region, model, os, event_name, device_id)
QUALIFY ingest_seq = min(ingest_seq) OVER device
