-- The conversions of each variant in every month that a run asks for.
-- uses: credited_conversions
WITH months AS (
    SELECT DISTINCT (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS period_start FROM report_runs
),
sharded AS (
    SELECT unnest(CASE WHEN country_code = 'RU' THEN ['ALL', 'RU'] ELSE ['ALL'] END) AS region, *
    FROM credited_conversions
    JOIN months ON string_split(shard_suffix, '_')[-1]
        BETWEEN strftime(period_start, '%Y%m%d') AND strftime(last_day(period_start) + 1, '%Y%m%d')
)
SELECT 'OLD' AS model, * FROM sharded WHERE date_trunc('month', install_time) = period_start
UNION ALL
SELECT 'NEW', * FROM sharded
WHERE date_trunc('month', event_time) = period_start AND event_time < install_time + INTERVAL 720 HOUR
