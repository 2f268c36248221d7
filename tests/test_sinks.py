"""Tests for stored tables, delivery part files and staging directories."""

import csv
import gzip
import io
from collections import defaultdict
from datetime import date, datetime
from itertools import product
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from attribution_audit.sinks import tables
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.parts import read_parts, write_parts
from attribution_audit.sinks.tables import KeyedTable, StoredTable
from attribution_audit.sinks.workspace import (
    StagingArea,
    new_temp_folder,
    get_checkpoint_folder,
)
from tests.compare import assert_rows, get_physical_plan, rows
from tests.work import stages_of

QUOTING_EDGE_CASES = [
    None,
    "",
    " a ",
    '"',
    '""',
    'a"',
    '" ,',
    "\\",
    '\\"',
    "a\\",
    "a,b",
    "#",
    "null",
]
SPECIAL_CHARACTERS = [
    "\n",
    "\n\n",
    "a\r\nb",
    "\r",
    "\t",
    "\0",
    'a\0\0"\0',
    "ж😀",
    "\N{BYTE ORDER MARK}",
]


def test_failed_write_preserves_previous_version(spark, output):
    table = StoredTable(spark, output)
    table.replace(spark.range(2), progress="first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()),
            progress="second",
        )
    assert (rows(table.read()), table.progress()) == ([(0,), (1,)], "first")

    table.replace(spark.range(5, 6))
    assert rows(table.read()) == [(5,)]
    assert f"{output}/version=1" in table.versions.superseded()


def test_writer_cleans_up_only_its_own_superseded_versions(spark, output):
    StoredTable(spark, output).replace(spark.range(1))
    table = StoredTable(spark, output)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    table.versions.tidy(keep=1)
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "version=1",
        "version=3",
        "version=4",
    ]
    assert table.read().count() == 4


def test_read_before_first_write_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        StoredTable(spark, output).read()


def test_partition_values_round_trip_and_support_pruning(spark, output):
    data = [(name, number) for number, name in enumerate(["", "007", "a/b=%", "x_[y]"])]
    table = StoredTable(spark, output, ["name"])
    table.replace_folders(spark.createDataFrame(data, "name string, number int"))
    assert_rows(StoredTable(spark, output).read(), data)
    assert (
        "007"
        in get_physical_plan(table.read().filter("name = '007'")).partition(
            "PartitionFilters"
        )[2]
    )


def test_empty_table_preserves_schema(spark, output):
    table = StoredTable(spark, output, ["name"])
    table.replace(spark.createDataFrame([], "name string, number int"))
    assert table.read().dtypes == [("name", "string"), ("number", "int")]


def test_append_batch_is_idempotent(spark, output):
    table = StoredTable(spark, output)
    for batch_id in (0, 0, 1, 1):
        table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(0,), (1,)]


def test_appends_are_compacted_without_data_loss(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 3)
    table = StoredTable(spark, output)
    live_dir_counts = []
    for batch_id in range(50):
        table.append_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        live_dir_counts.append(len(table.versions.latest()["live"]))
    assert (max(live_dir_counts), live_dir_counts[26]) == (6, 1)
    assert_rows(table.read(), [(batch_id,) for batch_id in range(50)])


def test_upserts_replace_by_key_across_compactions(spark, output):
    table = KeyedTable(spark, output, ["key"], max_changes=2)
    expected = {}
    for updates in ({"a": 1, None: 1}, {"a": None}, {None: 3, "b": 3}, {"b": 4}):
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key string, value int")
        )
        expected.update(updates)
        assert_rows(table.read(), expected.items())
    assert len(table.versions.superseded()) == 3
    assert_rows(
        table.read_matching(spark.createDataFrame([(None,), ("b",)], "key string")),
        [(None, 3), ("b", 4)],
    )


@pytest.mark.parametrize("max_bytes", [700, 5_000, 10**6])
def test_parts_respect_size_limit_without_data_loss(spark, output, max_bytes):
    rng = Random(0)
    texts = [*QUOTING_EDGE_CASES, *SPECIAL_CHARACTERS, "y" * 400, "z" * 900]
    texts += ["é" * rng.randrange(40) for _ in range(120)]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    day = date(2024, 3, 10)
    data = [("big", i, text, 0.1 * i, timestamp, day) for i, text in enumerate(texts)]
    data.append(("small", None, None, None, None, None))
    df = spark.createDataFrame(
        data,
        "team string, n long, text string, cost double, at timestamp_ntz, day date",
    )
    write_parts({"t": df}, ["team"], output, max_bytes)

    sizes = defaultdict(dict)
    for file in Path(output).rglob("*.gz"):
        content = gzip.decompress(file.read_bytes())
        header, *records = csv.reader(io.StringIO(content.decode(), newline=""))
        (team,) = {record[0] for record in records}
        part_no = int(file.parent.parent.name.removeprefix("part_no="))
        assert header == df.columns
        assert len(content) <= max_bytes or len(records) == 1
        assert part_no not in sizes[team]
        sizes[team][part_no] = len(content)
    assert all(
        sorted(parts) == list(range(1, len(parts) + 1)) for parts in sizes.values()
    )
    assert (len(sizes["big"]) == 1) == (max_bytes == 10**6)

    delivered_df = read_parts(spark, output, "t")
    assert_rows(delivered_df.select(*df.columns), data)
    assert all(
        sizes[team][part] == size
        for team, part, size in rows(delivered_df, "team", "part_no", "part_bytes")
    )


def test_special_character_combinations_round_trip(spark, output):
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product('a ",\\\r\n\0', repeat=length)
    ]
    df = spark.createDataFrame(
        [("g", text, None, text) for text in texts],
        "g string, a string, b string, c string",
    )
    write_parts({"t": df}, ["g"], output, 100_000)
    assert rows(read_parts(spark, output, "t"), *df.columns) == rows(df)


def test_group_at_size_limit_has_one_part_and_rerun_removes_stale_parts(spark, output):
    df = spark.createDataFrame([("a", "x" * 50), ("a", "y")], "g string, t string")
    group_bytes = len('g,t\n"a",""\n"a","y"\n') + 50
    for max_bytes, expected_parts in [
        (1, [1, 2]),
        (group_bytes - 1, [1, 2]),
        (group_bytes, [1, 1]),
    ]:
        write_parts({"t": df}, ["g"], output, max_bytes)
        assert [
            part for (part,) in rows(read_parts(spark, output, "t"), "part_no")
        ] == expected_parts


def test_large_group_is_written_once_and_not_shuffled(spark, output):
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "if(id % 500 = 0, null, 'a/b=[%]') AS g", "id"
    )
    with stages_of(spark) as stages:
        write_parts({"t": df}, ["g"], output, 20_000)
    assert sum(stage.outputRecords() for stage in stages) == 20_000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100

    delivered_df = read_parts(spark, output, "t")
    assert rows(delivered_df, "g", "id") == rows(df)
    assert rows(delivered_df.filter("g IS NULL"), "part_no") == [(1,)] * 40
    part_numbers = {
        part_no for (part_no,) in rows(delivered_df.filter("g IS NOT NULL"), "part_no")
    }
    assert part_numbers == set(range(1, len(delivered_df.inputFiles())))


def test_tables_written_together_keep_their_own_headers(spark, output):
    wide_df = spark.createDataFrame([("a", 1, "x")], "g string, `n %` long, t string")
    dfs_by_name = {
        "wide": wide_df,
        "narrow": wide_df.select("t", "g"),
        "empty": wide_df.limit(0),
    }
    write_parts(dfs_by_name, ["g"], output, 100)
    for name, df in dfs_by_name.items():
        assert rows(
            read_parts(spark, output, name).drop("part_no", "part_bytes")
        ) == rows(df)
    write_parts({"empty": dfs_by_name["empty"]}, ["g"], output, 100)
    assert read_parts(spark, output, "empty").isEmpty()


def test_staged_tables_are_removed_even_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), StagingArea(spark) as staging:
        assert staging.save(spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert staging.folder.startswith(get_checkpoint_folder(spark))
    assert not FileSystemClient(spark).exists(staging.folder)


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_temp_folder_requires_shared_checkpoint_dir():
    assert new_temp_folder(
        make_fake_cluster_session("hdfs:///shared/"), "report"
    ).startswith("hdfs:///shared/report-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_folder(make_fake_cluster_session(None), "report")
