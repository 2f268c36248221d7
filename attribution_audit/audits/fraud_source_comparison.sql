-- Each partner's fraud by the landed feed against its fraud by the raw downloads.
-- uses: segment_all, downloaded_user_events
SELECT
    region, model, landed.os, landed.event_name, landed.partner,
    count(*) AS total,
    count(landed.fraud_reason) FILTER (downloaded.fraud_reason IS NOT NULL) AS fraud_in_both,
    count(landed.fraud_reason) FILTER (downloaded.fraud_reason IS NULL) AS landed_only,
    count(downloaded.fraud_reason) FILTER (landed.fraud_reason IS NULL) AS downloaded_only
FROM segment_all AS landed JOIN downloaded_user_events AS downloaded USING (region, model, ingest_seq)
GROUP BY ALL
