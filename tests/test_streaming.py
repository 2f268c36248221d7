"""Tests for streaming jobs with late data and restarts. Jobs stop and resume after every delivery."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from attribution_audit.plans.partners import summarize
from attribution_audit.settings import DEFAULT_SETTINGS, REGISTRATION
from attribution_audit.sinks.versions import VersionStore
from attribution_audit.sources.streams import read_stream
from attribution_audit.sources.tables import EVENTS, read_events, table_path
from attribution_audit.streaming.alerts import (
    HOT_DEVICE_EVENT_THRESHOLD,
    FraudMatches,
    SiteBursts,
)
from attribution_audit.streaming.conversions import (
    DistinctConversions,
    HourlyConversions,
)
from attribution_audit.streaming.devices import DeviceSessions, StalledRegistrations
from attribution_audit.streaming.exports import ExportIngest
from attribution_audit.streaming.job import StreamJob
from attribution_audit.streaming.replay import replay
from attribution_audit.streaming.summary import LivePartnerSummary
from tests.builders import (
    build_arrow_table,
    download,
    event,
    build_export_csv,
    verdict,
    write_tables,
)
from tests.compare import (
    assert_matches_sql_definition,
    assert_rows,
    run_sql_definition,
    rows,
)
from tests.test_definitions import DEFINITIONS, JOBS

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one list of rows per job input, processes all available data and reads the result."""
    file_counter = count()

    def write_and_run(job, *tables):
        streams = []
        for (name, columns), table_rows in zip(job.inputs.items(), tables, strict=True):
            input_dir = tmp_path / name
            input_dir.mkdir(exist_ok=True)
            if table_rows:
                pq.write_table(
                    build_arrow_table(name, table_rows),
                    input_dir / f"{next(file_counter)}.parquet",
                )
            streams.append(read_stream(spark, name, str(input_dir), columns))
        job.run(*streams)
        return job.read()

    return write_and_run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but the job fails right after publishing the named table, before its batch is committed."""
    original_complete = VersionStore.complete

    def write_and_crash(crash_after, job, *tables):
        def complete_and_raise(version_store, *args, **kwargs):
            original_complete(version_store, *args, **kwargs)
            if version_store.path.endswith(crash_after):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionStore, "complete", complete_and_raise)
            deliver(job, *tables)

    return write_and_crash


def test_late_duplicate_is_dropped_but_near_duplicate_is_kept(spark, deliver):
    job = DistinctConversions(spark)
    deliver(job, [event(cost_value=0.0)] * 3)
    late_events = [
        event(cost_value=-0.0, ingest_seq=7, shard_suffix="20240601"),
        event(cost_value=0.0, ingest_seq=8, dma=""),
        event(cost_value=0.0, ingest_seq=9, event_time="2024-03-12 00:00:00.000001"),
    ]
    assert deliver(job, late_events).count() == 3


def test_hourly_conversions_are_not_double_counted_after_crash(
    spark, deliver, deliver_and_crash
):
    job = HourlyConversions(spark)
    deliver(job, [event()])
    deliver_and_crash("hours", job, [event(country_code="KZ")])
    assert rows(
        deliver(job, [event(install_time=None)]), "deliveries", "in_window", "from_ru"
    ) == [(3, 2, 2)]


def test_summary_matches_batch_result_after_each_micro_batch_and_crash(
    spark, make, deliver, deliver_and_crash
):
    job = LivePartnerSummary(spark)
    events = []
    fraud = []
    batches = [
        (None, [], [verdict(ingest_seq=5)]),
        ("claims", [event(ingest_seq=5)], []),
        (
            "summary",
            [event(ingest_seq=2, partner="B", country_code="KZ")],
            [verdict(ingest_seq=1, fraud_reason=None)],
        ),
    ]
    for crash_after, new_events, new_fraud in batches:
        events = events + new_events
        fraud = fraud + new_fraud
        if crash_after:
            deliver_and_crash(crash_after, job, new_events, new_fraud)
            new_events = new_fraud = []
        expected = summarize(make.events(*events), make.fraud(*fraud), DEFAULT_SETTINGS)
        assert_rows(deliver(job, new_events, new_fraud), rows(expected))

    # State retains only event 2 (all countries), event 5 (home country) and fraud record 1 (both scopes).
    deliver(job, [event(ingest_seq=9, partner="C")], [])
    assert rows(job.claims.read().selectExpr("inline(winners)"), "ingest_seq") == [
        (1,),
        (2,),
        (5,),
    ]


def test_fraud_matches_are_independent_of_arrival_order(spark, deliver):
    job = FraudMatches(spark)
    assert deliver(
        job, [event("d1")], [verdict("d2", event_time="2024-03-11 23:55:00")]
    ).isEmpty()
    outside_window = verdict(
        "d1", ingest_seq=3, event_time="2024-03-12 00:05:00.000001"
    )
    alerts = deliver(
        job, [event("d2", ingest_seq=2)], [verdict("d1", ingest_seq=2), outside_window]
    )
    assert rows(alerts, "event_seq", "fraud_seq") == [(1, 2), (2, 1)]


def test_fraud_matches_store_each_row_once_and_salt_only_hot_keys(spark, deliver):
    job = FraudMatches(spark)
    hot_event_count = HOT_DEVICE_EVENT_THRESHOLD + 1
    deliver(
        job,
        [event("flood", ingest_seq=0), event("quiet", ingest_seq=-1)],
        [verdict("flood")],
    )
    deliver(job, [event("flood")] * hot_event_count, [])
    alerts = deliver(
        job, [], [verdict("flood", ingest_seq=2), verdict("quiet", ingest_seq=3)]
    )
    hot_key_pairs = [
        (event_seq, fraud_seq)
        for event_seq in range(hot_event_count + 1)
        for fraud_seq in (1, 2)
    ]
    assert_rows(alerts.select("event_seq", "fraud_seq"), [(-1, 3), *hot_key_pairs])

    state = job.seen.read()
    assert rows(state.groupBy("device_id").count()) == [
        ("flood", hot_event_count + 3),
        ("quiet", 2),
    ]
    assert set(rows(state, "device_id", "salt")) == {
        ("quiet", 0),
        *(("flood", salt) for salt in range(job.salts)),
    }


@pytest.mark.parametrize("crash_after", ["alerts", "seen"])
def test_fraud_alert_is_emitted_exactly_once_after_crash(
    spark, deliver, deliver_and_crash, crash_after
):
    job = FraudMatches(spark)
    deliver_and_crash(crash_after, job, [event()], [verdict()])
    assert deliver(job, [event(None, ingest_seq=2)], []).count() == 1
    assert rows(deliver(job, [event(ingest_seq=3)], []), "event_seq", "fraud_seq") == [
        (1, 1),
        (3, 1),
    ]


def test_ingest_quarantines_invalid_download_and_is_idempotent_after_crash(
    spark, deliver, deliver_and_crash
):
    job = ExportIngest(spark)
    deliver_and_crash(
        "records", job, [download(build_export_csv([verdict()])), download("")]
    )
    ingest_summary = deliver(job, [download(build_export_csv([]), file_id=3)])
    assert rows(ingest_summary, "accepted_files", "rejected_files", "record_count") == [
        (2, 1, 1)
    ]
    assert rows(job.rejected(), "file_id", "problem") == [(2, "empty")]


def test_late_event_merges_two_sessions(spark, deliver):
    job = DeviceSessions(spark)
    assert (
        deliver(
            job,
            [
                event(event_time="2024-03-10 01:30"),
                event(event_time="2024-03-10 02:30"),
            ],
        ).count()
        == 2
    )
    sessions = deliver(job, [event(event_time="2024-03-10 02:00", event_name="std1")])
    assert rows(sessions, "event_count", "conversion_kinds") == [(3, 2)]


def test_late_slow_registrations_retract_burst_alert(spark, deliver):
    def build_registrations(prefix, install_time):
        return [
            event(
                f"{prefix}{n}",
                site_id="s",
                event_name=REGISTRATION,
                install_time=install_time,
            )
            for n in range(3)
        ]

    job = SiteBursts(spark)
    assert (
        rows(
            deliver(job, build_registrations("fast", "2024-03-12") * 2),
            "devices",
            "fast_devices",
        )
        == [(3, 3)] * 4
    )
    assert deliver(
        job,
        build_registrations("slow", None) + build_registrations("fast", "2024-03-12"),
    ).isEmpty()


def test_late_deposit_removes_device_from_stalled_registrations(spark, deliver):
    job = StalledRegistrations(spark)
    assert (
        deliver(
            job, [event(event_name=REGISTRATION), event(event_time="2024-04-04")]
        ).count()
        == 1
    )
    assert deliver(
        job, [event(ingest_seq=3, event_time="2024-04-03 23:59:59")]
    ).isEmpty()


def stop_after_one_batch(monkeypatch, job, *args, **kwargs):
    """Run a job and interrupt it after its second input batch is written but before it is read."""
    original_run, run_counter = StreamJob.run, count()

    def run_only_once(*run_args):
        if next(run_counter):
            raise InterruptedError
        original_run(*run_args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamJob, "run", run_only_once)
        job(*args, **kwargs)


def committed_batches(output):
    return len(list(Path(output).glob("checkpoint/commits/[0-9]*")))


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_interrupted_job_resumes_from_checkpoint(
    spark, messy_dir, output, monkeypatch, name
):
    assert run_sql_definition(
        messy_dir, DEFINITIONS[name], "FROM result LIMIT 1"
    ), "the tables do not exercise this job"
    stop_after_one_batch(monkeypatch, JOBS[name], spark, messy_dir, output=output)
    assert committed_batches(output) == 1
    assert_matches_sql_definition(
        JOBS[name](spark, messy_dir, output=output), messy_dir, DEFINITIONS[name]
    )
    assert committed_batches(output) == 3


@pytest.mark.parametrize("files", [1, 6])
def test_replay_ingests_only_new_rows_regardless_of_file_count(
    spark, messy_dir, tmp_path, monkeypatch, files
):
    events = read_events(spark, messy_dir)
    events_path = table_path(str(tmp_path), EVENTS)
    events.filter("ingest_seq % 5 != 0").repartition(files).write.parquet(events_path)
    job = HourlyConversions(spark, f"{tmp_path}/job")
    conf_before = dict(spark.conf.getAll)
    stop_after_one_batch(monkeypatch, replay, job, str(tmp_path))
    commit_counts = [committed_batches(job.path)]
    for _ in range(2):
        replay(job, str(tmp_path))
        commit_counts.append(committed_batches(job.path))
    assert commit_counts == [1, 3, 3]

    events.filter("ingest_seq % 5 = 0").write.parquet(events_path, mode="append")
    assert_matches_sql_definition(
        replay(job, str(tmp_path), deliveries=1), messy_dir, "hourly_conversions"
    )
    assert dict(spark.conf.getAll) == conf_before


def test_resuming_with_different_config_raises(spark, deliver, output):
    deliver(FraudMatches(spark, output, salts=2), [event()], [verdict()])
    with pytest.raises(ValueError, match="cannot resume"):
        deliver(FraudMatches(spark, output, salts=3), [], [])


def test_replaying_empty_tables_returns_empty_result(spark, tmp_path):
    assert replay(LivePartnerSummary(spark), write_tables(tmp_path)).isEmpty()
