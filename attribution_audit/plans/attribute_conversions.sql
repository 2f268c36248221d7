-- The distinct conversions of March 2024, once for each variant.
-- uses: report_variants, collect_conversion_events
SELECT
    region, model, os, ingest_seq, device_id, event_name, install_time, event_time, partner, media_source, country_code
FROM report_variants SEMI JOIN collect_conversion_events USING (ingest_seq)
