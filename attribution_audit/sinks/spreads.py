"""Repartitioning strategies applied before a partitioned write."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.session import session_options

ROWS_PER_SCAN_TASK = 250_000


def even_files(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance a large table so adaptive execution splits large partitions and coalesces small ones."""
    return rows.hint("rebalance", *folders)


def files_by_partner(rows: DataFrame, _: Sequence[str]) -> DataFrame:
    """Rebalance the device table into evenly sized files with few partners each, ready for per-partner writes.

    This also colocates a device's near-identical rows across variants, so they compress to about the size of one.
    """
    return even_files(rows, ["partner"])


def in_place(rows: DataFrame, _: Sequence[str]) -> DataFrame:
    """Skip repartitioning. Use when each task already holds rows for only a few output partitions."""
    return rows


def limit_scan_size(stored_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily keep scan partitions of ``stored_df`` small enough to widen and sort without spilling."""
    spark = stored_df.sparkSession
    option = "spark.sql.files.minPartitionNum"
    min_partitions = int(
        spark.conf.get(option, None) or spark.sparkContext.defaultParallelism
    )
    return session_options(
        spark,
        {
            option: str(
                max(min_partitions, ceil(stored_df.count() / ROWS_PER_SCAN_TASK))
            )
        },
    )


def one_file_per_folder(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Repartition to one file per output partition, for human-readable tables with a few rows per partner."""
    # Hash the columns; otherwise Spark may reuse an earlier shuffle on them that was coalesced to one partition.
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*folders)
    )
