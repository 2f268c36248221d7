-- The installs behind placeholder ids, against the devices that the report counts for them.
-- uses: report_variants, first_conversion_per_device
SELECT
    region, model, e.os, e.event_name, e.partner,
    count(DISTINCT row(e.device_id, e.install_time)) AS installs,
    count(candidates) AS counted,
    installs - counted AS hidden
FROM report_variants AS e LEFT JOIN first_conversion_per_device USING (region, model, ingest_seq)
WHERE regexp_full_match(coalesce(e.device_id, ''), '[0-]*')
GROUP BY region, model, e.os, e.event_name, e.partner
