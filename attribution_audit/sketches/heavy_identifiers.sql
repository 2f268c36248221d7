-- The values on at least half a percent of the rows that have the identifier.
SELECT *, sum(row_estimate) OVER (PARTITION BY id_kind)::BIGINT AS kind_rows
FROM (
    SELECT id_kind, id_value, count(*) AS row_estimate
    FROM (UNPIVOT inapp_events ON device_id, imei, site_id INTO NAME id_kind VALUE id_value)
    GROUP BY ALL
)
QUALIFY 200 * row_estimate >= kind_rows
