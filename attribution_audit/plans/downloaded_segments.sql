-- Each credited device once per segment, with fraud taken from the raw downloads.
-- uses: downloaded_user_events
SELECT *
FROM (
    SELECT *, unnest([
        'All', if(fraud_reason IS NULL, 'Clean', 'Fraud'), if(rejected_reason_value = 'organic', 'OrganicFraud', NULL)
    ]) AS segment
    FROM downloaded_user_events
)
WHERE partner IS NOT NULL AND segment IS NOT NULL
