"""Write a report as size-limited, gzipped CSV parts."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from attribution_audit.functions import csv_text
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.session import create_literal_df
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.versions import VersionStore


def write_parts(
    tables: Mapping[str, DataFrame], groups: Sequence[str], path: str, max_bytes: int
) -> None:
    """Publish ``tables`` atomically under ``path``, as ``table_name=T/<groups>/part_no=N/part_bytes=B/*.gz``.

    Each part is one CSV file with a header. It contains rows from one table and group and is at most ``max_bytes``
    uncompressed, unless a single row is larger. A group's parts are numbered consecutively from 1, and a
    group within the limit has one part. Strings are always quoted to distinguish null from ``""``.

    CSV is many times larger than a stored table, so large groups are not shuffled: each task splits its input
    rows into parts, the last of which may be undersized. The tables are evaluated more than once, so
    materialize any that are expensive to compute or nondeterministic.

    Groups become partition directories and are planned on the driver, so their cardinality must stay bounded.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    spark = next(iter(tables.values())).sparkSession
    partition_cols = ["table_name", *groups, "part_id"]
    headers = F.lit([",".join(df.columns) + "\n" for df in tables.values()])
    header = F.map_from_arrays(F.lit(list(tables)), headers)[F.col("table_name")]
    versions = VersionStore(spark, path)
    version = versions.next_folder()
    output_dir = f"{versions.path}/{version}"

    part_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    assignment = _make_part_assigner(max_bytes, part_sizes)(
        "group_no", F.octet_length(header), F.octet_length("line") + 1
    )
    (
        _build_grouped_lines(tables, groups, max_bytes)
        .withColumn("place", assignment)
        .select("table_name", *groups, "place.*", "line")
        .sortWithinPartitions(*partition_cols, "offset")
        .select(
            *partition_cols,
            F.when(F.col("offset") == 0, F.concat(header, "line"))
            .otherwise(F.col("line"))
            .alias("line"),
        )
        .write.partitionBy(*partition_cols)
        .text(output_dir, compression="gzip", lineSep="\n")
    )
    _rename_part_folders(
        versions.files,
        output_dir + "/*=*" * len(partition_cols),
        dict(part_sizes.value),
    )
    versions.complete(
        version,
        [version],
        schemas={name: df.schema.jsonValue() for name, df in tables.items()},
    )


def read_parts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table from the latest version under ``path``, adding ``part_no`` and ``part_bytes`` columns."""
    versions = VersionStore(spark, path)
    latest = versions.require_latest()
    table_dirs = (
        f"{versions.path}/{version}/table_name={table}" for version in latest["live"]
    )
    df = spark.read.csv(
        list(filter(versions.files.exists, table_dirs)),
        schema=StructType.fromJson(latest["schemas"][table]),
        header=True,
        multiLine=True,
        escape='"',
        # Defaults to the NUL character, which the reader would then strip from string values.
        charToEscapeQuoteEscaping='"',
        lineSep="\n",
        # Use a null sentinel that matches no real value, so only unquoted empty fields are read as null.
        nullValue=uuid4().hex,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    part_pattern = r"/part_no=([0-9]+)/part_bytes=([0-9]+)/[^/]+$"
    return df.withColumns(
        {
            "part_no": F.regexp_extract("_metadata.file_path", part_pattern, 1).cast(
                "bigint"
            ),
            "part_bytes": F.regexp_extract("_metadata.file_path", part_pattern, 2).cast(
                "bigint"
            ),
        }
    )


def _format_csv_field(field: StructField) -> Column:
    value = F.col(field.name)
    return (
        csv_text.quote(value)
        if field.dataType == StringType()
        else value.cast("string")
    )


def _render_csv_rows(table: str, df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Render each row as a CSV ``line``, with a lower bound on its size that is much cheaper to compute."""
    line = csv_text.join_fields(map(_format_csv_field, df.schema))
    string_sizes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    min_bytes = sum(string_sizes, F.lit(len(df.columns)))
    return df.select(
        F.lit(table).alias("table_name"),
        *groups,
        line.alias("line"),
        min_bytes.alias("least_bytes"),
    )


def _build_grouped_lines(
    tables: Mapping[str, DataFrame], groups: Sequence[str], max_bytes: int
) -> DataFrame:
    """Tag each CSV ``line`` with its ``group_no``, shuffling a group to one task only if it may fit in one part."""
    keys = ["table_name", *groups]
    lines = reduce(
        DataFrame.union,
        (_render_csv_rows(name, df, groups) for name, df in tables.items()),
    )
    plans_df = lines.groupBy(*keys).agg(
        (F.sum("least_bytes") <= max_bytes).alias("may_fit")
    )
    plans = [
        {**plan.asDict(), "group_no": group_no}
        for group_no, plan in enumerate(plans_df.collect())
    ]
    schema = plans_df.withColumn("group_no", F.lit(0)).schema

    def filter_lines(may_fit: bool) -> DataFrame:
        matching_plans = [plan for plan in plans if plan["may_fit"] == may_fit]
        table_lines = lines.filter(
            F.col("table_name").isin([plan["table_name"] for plan in matching_plans])
        )
        return lookup_join(
            table_lines,
            F.broadcast(create_literal_df(lines.sparkSession, matching_plans, schema)),
            keys,
        )

    return filter_lines(may_fit=False).union(
        filter_lines(may_fit=True).repartitionById(max(len(plans), 1), "group_no")
    )


def _make_part_assigner(
    max_bytes: int, part_sizes: Accumulator
) -> Callable[..., Column]:
    """Build a UDF that maps a line's group number, header size and line size to its ``part_id`` and ``offset``.

    Each task keeps one open part per group and adds every part's ID and size to ``part_sizes`` when it finishes.
    """

    def assign_parts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        base_part_id = TaskContext.get().partitionId() << 32
        open_parts, bytes_by_part = {}, {}
        for batch in batches:
            part_ids, offsets = [], []
            for group, header_bytes, line_bytes in zip(
                *(column.to_numpy().tolist() for column in batch), strict=True
            ):
                part_id = open_parts.get(group)
                if part_id is None or bytes_by_part[part_id] + line_bytes > max_bytes:
                    part_id = open_parts[group] = base_part_id + len(bytes_by_part)
                    bytes_by_part[part_id] = header_bytes
                part_ids.append(part_id)
                offsets.append(bytes_by_part[part_id] - header_bytes)
                bytes_by_part[part_id] += line_bytes
            columns = [pa.array(part_ids, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["part_id", "offset"])
        part_sizes.add(list(bytes_by_part.items()))

    return F.arrow_udf(
        assign_parts, "part_id bigint, offset bigint"
    ).asNondeterministic()


def _rename_part_folders(
    fs: FileSystemClient, pattern: str, part_sizes: Mapping[int, int]
) -> None:
    """Rename newly written ``part_id`` directories to ``part_no=N/part_bytes=B``, numbered within each group."""
    split_paths = (path.rpartition("/part_id=") for path in fs.glob(pattern))
    part_counts = Counter()
    for group_dir, part_id in sorted(
        (group_dir, int(part_id)) for group_dir, _, part_id in split_paths
    ):
        part_counts[group_dir] += 1
        part_dir = f"{group_dir}/part_no={part_counts[group_dir]}"
        fs.create_folder(part_dir)
        fs.move(
            f"{group_dir}/part_id={part_id}",
            f"{part_dir}/part_bytes={part_sizes[part_id]}",
        )
