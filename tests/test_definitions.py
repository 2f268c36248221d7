"""Test that every job with a SQL definition returns exactly the same result as that query."""

import pytest

from attribution_audit.cli import find_jobs
from attribution_audit.sql_definitions import find_definition_files
from tests.compare import assert_matches_sql_definition, run_sql_definition

JOBS = find_jobs()

# Maps job name to SQL definition name where the two differ.
DEFINITION_ALIASES = {
    "approx_heavy_identifiers": "heavy_identifiers",
    "distinct_partners": "partner_list",
    "fraud_pattern_mining": "fraud_patterns",
    "fraud_verdict_upsert": "merged_verdicts",
    "incremental_first_conversions": "all_first_conversions",
    "join_fraud": "user_events",
    "land_event_shards": "shard_inventory",
    "partner_chart_series": "chart_series",
    "partner_list_report": "partner_list",
    "partner_pivot_report": "pivot_with_total",
    "partner_segments_report": "partner_segments",
    "partner_summary_report": "partner_summary",
    "stream_device_sessions": "device_sessions",
    "stream_distinct_conversions": "distinct_conversions",
    "stream_export_ingest": "export_ledger",
    "stream_fraud_match": "fraud_matches",
    "stream_hourly_conversions": "hourly_conversions",
    "stream_partner_summary": "partner_summary",
    "stream_site_burst_alerts": "site_bursts",
    "stream_stalled_registrations": "stalled_registrations",
    "user_events_report": "user_events",
}
DEFINITIONS = {
    job: DEFINITION_ALIASES.get(job, job)
    for job in JOBS
    if DEFINITION_ALIASES.get(job, job) in find_definition_files()
}

# Together, these jobs cover every input table and writer type.
END_TO_END_JOBS = (
    "monthly_fraud_report",
    "user_events_report",
    "partner_pivot_report",
    "report_backfill",
    "land_event_shards",
    "fraud_verdict_upsert",
    "attribution_waterfall",
    "stream_distinct_conversions",
)


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_definition_on_messy_data(spark, messy_dir, job):
    assert run_sql_definition(
        messy_dir, DEFINITIONS[job], "FROM result LIMIT 1"
    ), "the tables do not exercise this job"
    assert_matches_sql_definition(
        JOBS[job](spark, messy_dir), messy_dir, DEFINITIONS[job]
    )


@pytest.mark.parametrize("job", END_TO_END_JOBS)
def test_job_matches_sql_definition_on_realistic_data(spark, sample_dir, job):
    assert_matches_sql_definition(
        JOBS[job](spark, sample_dir), sample_dir, DEFINITIONS[job]
    )
