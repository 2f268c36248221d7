-- Each requested month against the one before it.
-- uses: report_backfill
WITH months AS (
    SELECT (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS period_start FROM report_runs
),
later AS (FROM report_backfill WHERE total > 0),
earlier AS (SELECT * REPLACE ((period_start + INTERVAL 1 MONTH)::DATE AS period_start) FROM later)
SELECT
    period_start, region, model, os, event_name, partner,
    coalesce(later.total, 0) AS total,
    coalesce(later.fraud, 0) AS fraud,
    coalesce(earlier.total, 0) AS previous_total,
    coalesce(earlier.fraud, 0) AS previous_fraud,
    CASE WHEN earlier.total IS NULL THEN 'new' WHEN later.total IS NULL THEN 'gone' ELSE 'kept' END AS status,
    earlier.position - later.position AS places_gained
FROM later FULL JOIN earlier USING (period_start, region, model, os, event_name, partner)
WHERE period_start IN (FROM months) AND (period_start - INTERVAL 1 MONTH)::DATE IN (FROM months)
