"""Tests for reading shards and raw downloads. The malformed downloads are synthetic test data."""

import csv
import io
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from attribution_audit.audits.downloads import audit_download_files
from attribution_audit.loads.exports import land_downloads, localize_record_times
from attribution_audit.schemas import (
    EVENT_COLUMNS,
    EXTRA_FRAUD_COLUMNS,
    OPTIONAL_FRAUD_COLUMNS,
)
from attribution_audit.settings import DEFAULT_SETTINGS, EXPORT_ROW_LIMIT
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sources.downloads import (
    REQUIRED_COLUMNS,
    NULL_TOKENS,
    parse_download_records,
    read_download_folder,
)
from attribution_audit.sources.shards import read_shard_folders
from attribution_audit.sources.tables import (
    EVENTS,
    FRAUD,
    MissingColumnsError,
    read_downloads,
    read_fraud,
    table_path,
)
from tests.builders import build_arrow_table, download, event, build_export_csv, verdict
from tests.compare import assert_rows, rows

HEADER = build_export_csv([]).rstrip()
BOM = "\N{BYTE ORDER MARK}"


def parse_with_python(file_id, text):
    header, *records = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))
        if row
    ] or [[]]
    column_names = [name.lower().replace(" ", "_") for name in header]
    if text.count('"') % 2 or not set(REQUIRED_COLUMNS) <= set(column_names):
        return
    for record_no, record in enumerate(records, 1):
        values = (
            (record + [""] * len(column_names))[column_names.index(name)]
            for name in REQUIRED_COLUMNS
        )
        yield file_id, record_no, *(
            None if value in NULL_TOKENS else value for value in values
        )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_parsed_records_match_python_csv_reader(spark, request, tables):
    downloads = read_downloads(spark, request.getfixturevalue(tables))
    expected = [
        record
        for file in rows(downloads, "file_id", "csv_text")
        for record in parse_with_python(*file)
    ]
    assert_rows(
        parse_download_records(downloads).select(
            "file_id", "record_no", *REQUIRED_COLUMNS
        ),
        expected,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.text(st.sampled_from('a ",\\\r\n\0 é😀'), min_size=1),
        min_size=20,
        max_size=40,
    ),
    columns=st.permutations([*REQUIRED_COLUMNS, "ip"]),
)
def test_arbitrary_text_round_trips_in_any_column_order(make, values, columns):
    text = build_export_csv(
        (dict.fromkeys(columns, value) for value in values), columns
    )
    records = parse_download_records(make.downloads(download(text))).select(
        "record_no", "device_id", "fraud_reason"
    )
    assert_rows(
        records,
        [(record_no, value, value) for record_no, value in enumerate(values, 1)],
    )


def test_long_field_is_not_truncated(make):
    reason = '"a",\n' * 200_000
    records = parse_download_records(
        make.downloads(download(build_export_csv([{"fraud_reason": reason}])))
    )
    assert rows(records, "fraud_reason") == [(reason,)]


def test_audit_classifies_each_download_problem(make):
    expected = {
        f"{BOM}\r\n": ("empty", None, 0),
        '<a href="x>': ("not_an_export", None, 0),
        build_export_csv([{}], REQUIRED_COLUMNS[2:]): (
            "missing_columns",
            "attributed_touch_time,device_id",
            0,
        ),
        f'{HEADER}\nd1,,,,,,,,\n"d2': ("broken_quotes", None, 0),
        f"\n{HEADER}\n\n": ("no_records", None, 0),
        HEADER + "\nd1" * EXPORT_ROW_LIMIT: ("at_cap", None, EXPORT_ROW_LIMIT),
        f'{HEADER}\n""': ("short_records", None, 1),
        f'{HEADER}\n"a\nb",,,,,,,,,surplus': ("ok", None, 1),
    }
    audit = audit_download_files(make.downloads(*map(download, expected))).drop(
        "reason_count"
    )
    assert_rows(
        audit,
        [(file_id, *finding) for file_id, finding in enumerate(expected.values(), 1)],
    )


def test_csv_folder_is_ingested_without_personal_data(spark, tmp_path, output):
    wide_csv = build_export_csv(
        [{"device_id": "d1", "ip": "10.0.0.1"}],
        [*EXTRA_FRAUD_COLUMNS, *REQUIRED_COLUMNS],
    )
    folder = tmp_path / "fraud downloads"
    folder.mkdir()
    (folder / "1_iOS_ru_2024-03-01_2024-03-31.csv").write_text(
        wide_csv, encoding="utf-8-sig"
    )
    (folder / "2_Android_all_2024-02-01_2024-02-29_UTC.csv").write_text(
        build_export_csv([{"device_id": "d2"}])
    )
    (folder / "3_iOS_ru_2024-03-01_2024-03-31.csv").write_text("")
    (folder / "4_iOS_ru_2024-03-01_2024-03-31.csv").write_text("Try again later")
    (folder / "notes.txt").write_text("not a download")

    downloads = read_download_folder(spark, str(folder))
    assert rows(downloads.filter("time_zone = 'UTC'"), "file_id", "period_end") == [
        (2, date(2024, 2, 29))
    ]
    records = land_downloads(downloads, output)
    assert rows(records, "file_id", "os", "device_id") == [
        (1, "iOS", "d1"),
        (2, "Android", "d2"),
    ]
    assert not set(records.columns) & set(EXTRA_FRAUD_COLUMNS)
    quarantine = StoredTable(spark, f"{output}/unusable_downloads").read()
    assert rows(quarantine, "problem", "csv_text") == [
        ("empty", ""),
        ("not_an_export", "Try again later"),
    ]


def test_invalid_download_filename_raises(spark, tmp_path):
    (tmp_path / "fraud.csv").write_text(HEADER)
    with pytest.raises(PySparkException, match="unexpected download name"):
        read_download_folder(spark, str(tmp_path)).collect()


def test_timestamps_are_localized_and_malformed_values_are_quarantined(
    spark, make, output
):
    good = {
        "event_time": "2024-03-31 21:00:00",
        "install_time": "2012-06-01 00:00:00",
        "detection_date": "2024-03-31",
    }
    bad = {
        "event_time": "2024-03-01 23:59:60",
        "install_time": "2024-03-01 10:00:00\n",
        "detection_date": "2023-02-29",
    }
    times = localize_record_times(
        make.downloads(download(build_export_csv([good, bad]), time_zone="UTC")), output
    )
    assert rows(times.drop("file_id", "attributed_touch_time")) == [
        (1, datetime(2012, 6, 1, 4), datetime(2024, 4, 1), date(2024, 3, 31), 0, False),
        (2, None, None, None, 3, False),
    ]
    quarantine = StoredTable(spark, f"{output}/malformed_records").read()
    assert rows(quarantine, "record_no", *bad) == [(2, *bad.values())]


def test_shard_folders_are_pruned_by_period(spark, tmp_path):
    shard = build_arrow_table(EVENTS, [event()]).drop_columns(["os", "shard_suffix"])
    shard = shard.rename_columns(
        [name.replace("_", " ").title() for name in shard.column_names]
    )
    for name in (
        "ios_20240229",
        "ios_20240301",
        "ios_re load+2_20240401",
        "ios_20240402",
        "droid_20240305v2",
    ):
        (tmp_path / name).mkdir()
        pq.write_table(shard, tmp_path / name / "rows.parquet")
    prefixes = {"iOS": f"{tmp_path}/ios_", "Android": f"{tmp_path}/droid_"}

    events = read_shard_folders(spark, prefixes, DEFAULT_SETTINGS.period)
    assert events.dtypes == list(EVENT_COLUMNS.items())
    assert len(events.inputFiles()) == 3
    assert rows(events, "os", "shard_suffix") == [
        ("Android", "20240305v2"),
        ("iOS", "20240301"),
        ("iOS", "re load+2_20240401"),
    ]
    assert read_shard_folders(spark, prefixes).count() == 5
    assert read_shard_folders(spark, {"iOS": f"{tmp_path}/none_"}).isEmpty()


def test_missing_column_is_reported_for_table_and_single_shard(spark, make, tmp_path):
    fraud = make.fraud(verdict()).drop(*OPTIONAL_FRAUD_COLUMNS)
    fraud.write.parquet(table_path(f"{tmp_path}/lean", FRAUD))
    assert read_fraud(spark, f"{tmp_path}/lean").count() == 1
    fraud.drop("fraud_reason").write.parquet(table_path(str(tmp_path), FRAUD))
    with pytest.raises(
        MissingColumnsError, match="fraud_records.parquet lacks fraud_reason$"
    ):
        read_fraud(spark, str(tmp_path))

    make.events(event()).write.parquet(f"{tmp_path}/ios_20240301")
    make.events(event()).drop("partner").write.parquet(f"{tmp_path}/ios_20240302")
    with pytest.raises(MissingColumnsError, match="ios_20240302 lacks partner$"):
        read_shard_folders(spark, {"iOS": f"{tmp_path}/ios_"})


def test_reading_raw_shards_casts_timestamps_and_assigns_ingest_seq(
    spark, make, tmp_path
):
    def write_raw_shard(folder, *device_ids, event_time="2024-03-10 02:30:00"):
        shard = make.events(*map(event, device_ids)).drop(
            "ingest_seq", "os", "shard_suffix"
        )
        raw = shard.withColumns(
            {"event_time": F.lit(event_time), "install_time": F.lit("")}
        )
        raw.coalesce(1).write.parquet(str(tmp_path / folder))

    write_raw_shard("ios_20240302", "c")
    write_raw_shard("ios_reload_20240301", "a", "b")
    write_raw_shard("bad_20240301", "d", event_time="soon")
    events = read_shard_folders(spark, {"iOS": f"{tmp_path}/ios_"})
    assert [
        device_id for _, device_id in sorted(rows(events, "ingest_seq", "device_id"))
    ] == ["a", "b", "c"]
    assert set(rows(events, "install_time", "event_time")) == {
        (None, datetime(2024, 3, 10, 2, 30))
    }
    with pytest.raises(PySparkException, match="soon"):
        read_shard_folders(spark, {"iOS": f"{tmp_path}/bad_"}).collect()
