-- The IPv4 /24 subnets with three or more fraud devices.
WITH rejected AS (
    SELECT
        *,
        list_transform(string_split(ip, '.'), lambda part: try_cast(part AS UTINYINT)) AS octets,
        octets[:3] AS prefix
    FROM fraud_records
    WHERE fraud_reason IS NOT NULL AND device_id IS NOT NULL AND len(octets) = 4 AND array_to_string(octets, '.') = ip
),
reasons AS (
    SELECT prefix, first(fraud_reason ORDER BY devices DESC, fraud_reason) AS top_reason
    FROM (SELECT prefix, fraud_reason, count(DISTINCT [os, device_id]) AS devices FROM rejected GROUP BY ALL)
    GROUP BY ALL
),
subnets AS (
    SELECT
        prefix,
        count(DISTINCT [os, device_id]) AS devices,
        count(DISTINCT ip) AS addresses,
        count(DISTINCT site_id) AS sites
    FROM rejected
    GROUP BY ALL
)
SELECT
    array_to_string(prefix, '.') || '.0/24' AS subnet, devices, addresses, sites, top_reason,
    row_number() OVER (ORDER BY devices DESC, prefix) AS position
FROM subnets JOIN reasons USING (prefix)
WHERE devices >= 3
