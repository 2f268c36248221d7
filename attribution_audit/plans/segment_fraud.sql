-- The credited devices with a fraud reason.
-- uses: segment_all
SELECT * FROM segment_all WHERE fraud_reason IS NOT NULL
