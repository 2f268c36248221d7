"""Test incrementally loaded tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from attribution_audit.audits.events import event_quality_checks
from attribution_audit.loads.current_verdicts import CurrentVerdicts
from attribution_audit.loads.first_conversions import (
    FirstConversions,
    incremental_first_conversions,
    split_into_loads,
)
from attribution_audit.loads.gate import validate_and_load_inputs
from attribution_audit.loads.shards import LandedEvents
from attribution_audit.settings import DEFAULT_SETTINGS
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.versions import VersionStore
from attribution_audit.sources.shards import list_shards
from attribution_audit.sources.tables import (
    MissingColumnsError,
    read_downloads,
    read_events,
    read_fraud,
)
from tests.builders import download, event, build_export_csv, verdict, write_tables
from tests.compare import assert_matches_sql_definition, get_physical_plan, rows


def stop(*_, **__):
    raise InterruptedError


def test_reload_overwrites_only_affected_partitions(spark, make, output):
    landed = LandedEvents(spark, output)
    initial_events = make.events(
        event("old"),
        event("other day", shard_suffix="20240229"),
        event("other platform", os="iOS"),
        event("undated", shard_suffix="20240312v2"),
    )
    landed.load(initial_events)
    assert rows(landed.read().drop("shard_date")) == rows(initial_events)

    reloaded_event = event("undated", shard_suffix="20240312v2", ingest_seq=4)
    landed.load(
        make.events(
            event("new", shard_suffix="reload_20240312", ingest_seq=9), reloaded_event
        )
    )
    assert rows(landed.read(), "device_id", "shard_date") == [
        ("new", date(2024, 3, 12)),
        ("other day", date(2024, 2, 29)),
        ("other platform", date(2024, 3, 12)),
        ("undated", None),
    ]
    march = landed.read(DEFAULT_SETTINGS.period)
    assert rows(march, "device_id") == [("new",), ("other platform",), ("undated",)]
    assert (
        "2024-04-01"
        in get_physical_plan(march)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


def test_shards_with_missing_or_mistyped_columns_are_rejected(spark, make, output):
    invalid_events = (
        make.events(event()).drop("imei").withColumn("cost_value", F.lit("1"))
    )
    with pytest.raises(
        ValueError,
        match="cost_value should be double but is string; imei should be string but is abs",
    ):
        LandedEvents(spark, output).load(invalid_events)


def test_verdict_upsert_is_order_independent_and_atomic(
    spark, messy_dir, output, monkeypatch
):
    verdicts = CurrentVerdicts(spark, output)
    verdicts.start(read_fraud(spark, messy_dir))
    downloads = read_downloads(spark, messy_dir)
    verdicts.merge(downloads.filter("file_id > 40"))

    rows_before_failure = rows(verdicts.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionStore, "complete", stop)
        verdicts.merge(downloads)
    assert rows(verdicts.read()) == rows_before_failure

    verdicts.start(read_fraud(spark, messy_dir))
    verdicts.merge(downloads.filter("file_id <= 50"))
    assert_matches_sql_definition(verdicts.read(), messy_dir, "merged_verdicts")


def test_first_conversions_merge_is_order_independent_and_idempotent(
    spark, messy_dir, output, monkeypatch
):
    early, middle, late = split_into_loads(
        read_events(spark, messy_dir), ["20240305", "20240313"]
    )
    FirstConversions(spark, output).merge(late)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionStore, "complete", stop)
        FirstConversions(spark, output).merge(early)

    first_conversions = FirstConversions(spark, output)
    assert first_conversions.shards_done() == set(rows(late, "os", "shard_suffix"))
    for batch in (late, early, middle, early):
        first_conversions.merge(batch)
    assert_matches_sql_definition(
        first_conversions.read(), messy_dir, "all_first_conversions"
    )


def test_incremental_run_ingests_new_shards_regardless_of_date(spark, tmp_path, output):
    events = [event(ingest_seq=5), event("d2", ingest_seq=6, shard_suffix="20240402")]
    incremental_first_conversions(spark, write_tables(tmp_path, events), output=output)
    events += [
        event("d3", ingest_seq=7, shard_suffix="20240403"),
        event(ingest_seq=1, shard_suffix="reload_20240312", partner="B"),
        event(ingest_seq=8, os="iOS"),
    ]
    data_dir = write_tables(tmp_path, events)
    first_conversions = incremental_first_conversions(spark, data_dir, output=output)
    assert rows(first_conversions, "ingest_seq", "deliveries") == [
        (1, 2),
        (6, 1),
        (7, 1),
        (8, 1),
    ]
    assert_matches_sql_definition(first_conversions, data_dir, "all_first_conversions")


def test_incremental_run_ingests_rows_appended_to_already_merged_shard(
    spark, tmp_path, output
):
    events = [
        event(ingest_seq=5),
        event("d2", ingest_seq=6),
        event(ingest_seq=2**40, os="iOS"),
    ]
    incremental_first_conversions(spark, write_tables(tmp_path, events), output=output)
    events += [
        event(ingest_seq=7),
        event("d3", ingest_seq=8),
        event("d4", ingest_seq=2, shard_suffix="20240320"),
    ]
    events += [event(ingest_seq=2**40 + 1, os="iOS")]
    data_dir = write_tables(tmp_path, events)
    first_conversions = incremental_first_conversions(spark, data_dir, output=output)
    assert sorted(rows(first_conversions, "ingest_seq", "deliveries")) == [
        (2, 1),
        (5, 2),
        (6, 1),
        (8, 1),
        (2**40, 2),
    ]
    assert_matches_sql_definition(first_conversions, data_dir, "all_first_conversions")


def test_schema_validation_checks_each_input_independently(
    spark, make, tmp_path, output
):
    events = make.events(event("d1"), event("d1"), event(None)).drop(
        "os", "shard_suffix"
    )
    events.withColumnRenamed("device_id", "Tracker ID").write.parquet(
        f"{tmp_path}/ios_20240301"
    )
    events.drop("partner", "imei").write.parquet(f"{tmp_path}/ios_20240302")
    csv_text = build_export_csv([verdict("d1"), verdict("d2")])
    csv_texts = [
        csv_text.replace("Device Id", "Tracker ID"),
        csv_text.replace("Device Id", "Ref"),
        csv_text + '"cut',
    ]
    shards = list_shards(spark, {"iOS": f"{tmp_path}/ios_"})
    downloads = make.downloads(*map(download, csv_texts))
    renames = {"Tracker ID": "device_id"}

    with pytest.raises(
        MissingColumnsError,
        match="download 2 lacks device_id; iOS shard 20240302 lacks imei, partner",
    ):
        validate_and_load_inputs(shards, downloads, output, renames, strict=True)
    assert not StoredTable(spark, f"{output}/events").exists()

    assert rows(validate_and_load_inputs(shards, downloads, output, renames)) == [
        ("download", "Android", "1", None, True, 2, 2),
        ("download", "Android", "2", "device_id", False, 0, 0),
        ("download", "Android", "3", None, False, 0, 0),
        ("shard", "iOS", "20240301", None, True, 3, 1),
        ("shard", "iOS", "20240302", "imei,partner", False, 0, 0),
    ]
    assert rows(StoredTable(spark, f"{output}/refused").read(), "input_name") == [
        ("2",),
        ("20240302",),
        ("3",),
    ]


def test_invalid_event_is_quarantined_once_with_all_failed_rules(
    spark, tmp_path, output
):
    events = [
        event(),
        event("0-0", country_code="ru", event_name=" FTD1"),
        event(install_time=None, shard_suffix="x"),
    ]
    event_quality_checks(spark, write_tables(tmp_path, events), output)
    assert rows(StoredTable(spark, output).read(), "ingest_seq", "failed_rules") == [
        (2, ["blank_device", "bad_country", "near_miss_name"]),
        (3, ["missing_time", "bad_shard"]),
    ]
