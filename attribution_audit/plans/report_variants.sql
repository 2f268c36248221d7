-- The conversion rows of March 2024, once for each variant that takes them.
-- uses: regional_conversions
SELECT region, 'OLD' AS model, * EXCLUDE (region)
FROM regional_conversions
WHERE date_trunc('month', install_time) = DATE '2024-03-01'
UNION ALL
SELECT region, 'NEW' AS model, * EXCLUDE (region)
FROM regional_conversions
WHERE date_trunc('month', event_time) = DATE '2024-03-01' AND event_time < install_time + INTERVAL 720 HOUR
