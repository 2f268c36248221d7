-- The devices with a fraud reason on any verdict.
SELECT DISTINCT os, device_id, true AS is_flagged FROM fraud_records WHERE fraud_reason IS NOT NULL
