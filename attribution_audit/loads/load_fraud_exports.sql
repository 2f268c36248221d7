-- The downloaded records with the columns that the report needs.
-- uses: scan_fraud_csv
SELECT * EXCLUDE (rejected_reason, partner, media_source, campaign, site_id, match_type) FROM scan_fraud_csv
