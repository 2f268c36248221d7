-- The credited devices without a fraud reason.
-- uses: segment_all
SELECT * FROM segment_all WHERE fraud_reason IS NULL
