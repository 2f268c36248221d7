-- The conversion rows of March 2024's install cohort.
-- uses: report_variants
SELECT * EXCLUDE (region, model) FROM report_variants WHERE region = 'ALL' AND model = 'OLD'
