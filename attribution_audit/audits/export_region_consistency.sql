-- How March 2024's RU downloads agree with the RU part of those for all countries.
-- uses: period_download_records
WITH verdicts AS (
    SELECT
        os, event_name, device_id,
        list(fraud_reason ORDER BY file_id, record_no) FILTER (region = 'RU' AND upper(country_code) = 'RU') AS in_home,
        list(fraud_reason ORDER BY file_id, record_no) FILTER (region = 'ALL') AS in_all
    FROM period_download_records
    WHERE region = 'RU' OR upper(country_code) = 'RU'
    GROUP BY ALL
)
SELECT
    os, event_name,
    CASE
        WHEN in_home IS NULL AND in_all IS NULL THEN 'foreign'
        WHEN in_home IS NULL THEN 'missing_from_home'
        WHEN in_all IS NULL THEN 'missing_from_all'
        WHEN in_home[1] IS DISTINCT FROM in_all[1] THEN 'different_reason'
        ELSE 'agrees'
    END AS finding,
    count(*) AS devices
FROM verdicts
GROUP BY ALL
