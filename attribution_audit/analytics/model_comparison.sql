-- Each partner's devices under both models and under one only.
-- uses: segment_all
SELECT
    e.region, e.os, e.event_name, e.partner,
    count(*) FILTER (e.model = 'NEW' AND e.partner = other.partner) AS in_both,
    count(*) FILTER (e.model = 'NEW' AND e.partner IS DISTINCT FROM other.partner) AS new_only,
    count(*) FILTER (e.model = 'OLD' AND e.partner IS DISTINCT FROM other.partner) AS old_only,
    count(*) FILTER (e.model = 'NEW' AND e.partner <> other.partner) AS switched_in,
    count(e.fraud_reason) FILTER (e.model = 'NEW') AS fraud_new,
    count(e.fraud_reason) FILTER (e.model = 'OLD') AS fraud_old
FROM segment_all AS e
LEFT JOIN segment_all AS other
    ON other.region = e.region AND other.os = e.os AND other.event_name = e.event_name
    AND other.device_id IS NOT DISTINCT FROM e.device_id AND other.model <> e.model
GROUP BY ALL
