-- What each partner's pack holds in every device list.
-- uses: partner_event_grid, downloaded_segments
SELECT
    region, model, os, partner, event_name, segment,
    count(ingest_seq) AS devices, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM (SELECT *, unnest(['All', 'Fraud', 'OrganicFraud', 'Clean']) AS segment FROM partner_event_grid)
LEFT JOIN downloaded_segments USING (region, model, os, partner, event_name, segment)
GROUP BY ALL
