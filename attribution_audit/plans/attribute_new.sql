-- The conversion rows of March 2024 that are inside their window.
-- uses: report_variants
SELECT * EXCLUDE (region, model) FROM report_variants WHERE region = 'ALL' AND model = 'NEW'
