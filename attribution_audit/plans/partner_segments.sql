-- Each credited device once per segment.
-- uses: segment_all, segment_fraud, segment_clean, segment_organic_fraud
SELECT region, model, os, segment, * EXCLUDE (region, model, os, segment)
FROM (
    SELECT 'All' AS segment, * FROM segment_all
    UNION ALL SELECT 'Fraud', * FROM segment_fraud
    UNION ALL SELECT 'Clean', * FROM segment_clean
    UNION ALL SELECT 'OrganicFraud', * FROM segment_organic_fraud
)
