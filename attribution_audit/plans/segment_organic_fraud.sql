-- The credited devices that were really organic.
-- uses: segment_all
SELECT * FROM segment_all WHERE rejected_reason_value = 'organic'
