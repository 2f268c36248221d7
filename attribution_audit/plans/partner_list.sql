-- The partners of each variant and platform.
-- uses: report_variants
SELECT DISTINCT region, model, os, partner FROM report_variants WHERE partner IS NOT NULL
