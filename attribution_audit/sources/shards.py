"""Read daily event shards stored in sibling folders and identified only by folder name."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attribution_audit.functions.shards import shard_token
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.operators.running import running_total
from attribution_audit.schemas import (
    EVENT_COLUMNS,
    SOURCE_COLUMNS,
    TIME_COLUMNS,
    to_ddl,
)
from attribution_audit.settings import Period
from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import (
    MissingColumnsError,
    Renames,
    find_missing_columns,
    to_canonical_names,
    require_columns,
)

# Size of the ``ingest_seq`` range reserved for each file when the column has to be generated.
SEQUENCE_NUMBERS_PER_FILE = 1 << 36


class Shard(NamedTuple):
    """A folder of Parquet files named ``<stem><suffix>``, and its schema."""

    os: str
    stem: str
    suffix: str
    path: str
    schema: StructType

    def missing(self, renames: Renames = None) -> list[str]:
        return find_missing_columns(
            to_canonical_names(self.schema.names, renames), SOURCE_COLUMNS
        )


def list_shards(
    spark: SparkSession, prefixes: Mapping[str, str], period: Period | None = None
) -> list[Shard]:
    """List the shards of all platforms. There are only a few per day, regardless of data volume.

    ``prefixes`` maps each platform to the path prefix of its Parquet folders, such as
    ``{"iOS": "/lake/events_ios_"}``. If ``period`` is given, folders outside it are pruned without being read.
    """

    def describe_shard(platform: str, stem: str, suffix: str, path: str) -> Shard:
        return Shard(platform, stem, suffix, path, spark.read.parquet(path).schema)

    tasks = []
    for platform, prefix in prefixes.items():
        stem = prefix.rpartition("/")[2]
        for path in FileSystemClient(spark).glob(f"{prefix}*"):
            suffix = unquote(path.rpartition("/")[2].removeprefix(stem))
            if period is None or _is_shard_for_period(suffix, period):
                tasks.append(partial(describe_shard, platform, stem, suffix, path))
    return run_concurrently(spark, tasks)


def read_shards(
    spark: SparkSession, shards: Sequence[Shard], renames: Renames = None
) -> DataFrame:
    """Read each shard with its own schema and union them into one events table. Raise if any lacks a source column.

    Accepts the tracker's raw format: spaces and capitals in column names, string timestamps, and no
    ``ingest_seq`` (which must be in all shards or none). An unparseable timestamp fails the job.
    """
    if missing_columns := {
        shard.path: shard.missing(renames) for shard in shards if shard.missing(renames)
    }:
        raise MissingColumnsError(missing_columns)
    paths_without_seq = [
        shard.path
        for shard in shards
        if ARRIVAL_COLUMN not in to_canonical_names(shard.schema.names, renames)
    ]
    if 0 < len(paths_without_seq) < len(shards):
        raise MissingColumnsError(dict.fromkeys(paths_without_seq, [ARRIVAL_COLUMN]))
    if not shards:
        return spark.createDataFrame([], to_ddl(EVENT_COLUMNS))

    groups = defaultdict(list)
    for shard in shards:
        groups[shard.os, shard.stem, shard.schema.json()].append(shard)
    events = reduce(
        DataFrame.unionByName,
        (_read_shard_group(spark, group, renames) for group in groups.values()),
    )
    return require_columns(
        _with_ingest_seq(events) if paths_without_seq else events, EVENT_COLUMNS
    )


def read_shard_folders(
    spark: SparkSession,
    prefixes: Mapping[str, str],
    period: Period | None = None,
    renames: Renames = None,
) -> DataFrame:
    """Run :func:`read_shards` on the result of :func:`list_shards`. Each folder's suffix becomes ``shard_suffix``."""
    return read_shards(spark, list_shards(spark, prefixes, period), renames)


def _is_shard_for_period(suffix: str, period: Period) -> bool:
    first_token, last_token = period.shard_tokens
    return first_token <= suffix.rpartition("_")[2] <= last_token


def _read_shard_group(
    spark: SparkSession, shards: Sequence[Shard], renames: Renames
) -> DataFrame:
    """Read shards that share a platform, stem and schema."""
    platform, stem, _, _, schema = shards[0]
    raw = spark.read.schema(schema).parquet(*(shard.path for shard in shards))
    with_metadata = raw.select("*", "_metadata.file_path", "_metadata.row_index")
    renamed = with_metadata.toDF(*to_canonical_names(with_metadata.columns, renames))

    # Decode twice: paths are URIs, and Spark also escapes some characters in partition folder names.
    suffix = _percent_decode(
        F.regexp_extract(
            _percent_decode(F.col("file_path")), f"/{re.escape(stem)}([^/]*)/[^/]+$", 1
        )
    )
    string_time_columns = [
        name
        for name, dtype in renamed.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]
    parsed_times = {
        name: F.to_timestamp_ntz(F.nullif(name, F.lit("")))
        for name in string_time_columns
    }
    events = renamed.withColumns(
        {"os": F.lit(platform), "shard_suffix": suffix, **parsed_times}
    )
    return events.select(
        *(name for name in EVENT_COLUMNS if name in events.columns),
        "file_path",
        "row_index",
    )


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs and percent signs that are not part of an escape."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def _with_ingest_seq(events: DataFrame) -> DataFrame:
    """Generate ``ingest_seq`` in storage order (shard, file, row). The values are only valid within this read."""
    files = events.select("file_path", shard_token().alias("token")).distinct()
    numbered_files = materialize(
        running_total(files, [], F.col("token"), ["file_path"]), "shard-files"
    )
    ingest_seq = F.col("running") * SEQUENCE_NUMBERS_PER_FILE + F.col("row_index")
    return lookup_join(events, numbered_files, ["file_path"]).withColumn(
        ARRIVAL_COLUMN, ingest_seq
    )
