-- Each key's first landed verdict, overridden by its latest download.
-- uses: load_fraud_exports, conversion_names
WITH stored AS (
    FROM fraud_records SEMI JOIN conversion_names USING (event_name)
    QUALIFY row_number() OVER (PARTITION BY os, event_name, device_id ORDER BY ingest_seq) = 1
),
changes AS (
    FROM load_fraud_exports SEMI JOIN conversion_names USING (event_name)
    QUALIFY row_number() OVER (PARTITION BY os, event_name, device_id ORDER BY file_id DESC, record_no) = 1
)
SELECT
    coalesce(c.os, s.os) AS os,
    coalesce(c.event_name, s.event_name) AS event_name,
    coalesce(c.device_id, s.device_id) AS device_id,
    if(c.file_id IS NULL, s.fraud_reason, c.fraud_reason) AS fraud_reason,
    if(c.file_id IS NULL, s.rejected_reason_value, c.rejected_reason_value) AS rejected_reason_value,
    c.file_id,
    CASE
        WHEN c.file_id IS NULL THEN 'untouched'
        WHEN s.ingest_seq IS NULL THEN 'inserted'
        WHEN c.fraud_reason IS DISTINCT FROM s.fraud_reason THEN 'updated'
        WHEN c.rejected_reason_value IS DISTINCT FROM s.rejected_reason_value THEN 'updated'
        ELSE 'confirmed'
    END AS outcome
FROM stored AS s
FULL JOIN changes AS c ON c.os = s.os AND c.event_name = s.event_name AND c.device_id IS NOT DISTINCT FROM s.device_id
