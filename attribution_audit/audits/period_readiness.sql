-- What has landed for each run and platform.
-- uses: shard_inventory, conversion_names
WITH runs AS (
    SELECT
        run_id,
        unnest(['Android', 'iOS']) AS os,
        (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS period_start,
        last_day(period_start) AS period_end
    FROM report_runs
),
coverage AS (
    SELECT
        run_id, os, period_start, period_end,
        count(*) AS days_needed,
        count(*) FILTER (row_count IS NULL) AS days_missing,
        min(shard_date) FILTER (row_count IS NULL) AS first_missing,
        coalesce(sum(conversion_rows), 0)::BIGINT AS conversion_rows
    FROM (SELECT *, unnest(generate_series(period_start, period_end + 1, INTERVAL 1 DAY))::DATE AS shard_date FROM runs)
    LEFT JOIN shard_inventory USING (os, shard_date)
    GROUP BY ALL
),
verdicts AS (
    SELECT os, date_trunc('month', event_time)::DATE AS period_start, count(*) AS n
    FROM fraud_records SEMI JOIN conversion_names USING (event_name)
    GROUP BY ALL
)
SELECT coverage.*, coalesce(n, 0) AS fraud_rows, days_missing = 0 AND fraud_rows > 0 AS ready
FROM coverage LEFT JOIN verdicts USING (os, period_start)
