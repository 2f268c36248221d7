"""Keep the first row of each group.

This is an aggregate rather than a window, so every input task reduces its share of a group to one
row before the shuffle, and a placeholder id that holds a third of the table costs no more than any other.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL_COLUMN = "ingest_seq"

# About this many rows are held by a task that looks for repeats.
ROWS_PER_TASK = 200_000

# Rows are counted in this many buckets. One with so many rows over twice the mean holds a flood of copies.
HOT_KEY_BUCKETS = 4096
HOT_KEY_ROW_THRESHOLD = 500


def first_value_where(
    value: Column | str, among: Column, order: Column | None = None
) -> Column:
    """Aggregate: ``value`` on the lowest-ordered row that meets ``among``; by default the first to arrive."""
    return F.min_by(
        value, F.when(among, F.col(ARRIVAL_COLUMN) if order is None else order)
    )


def earliest(time: str) -> Column:
    """An order by a time column, with arrival breaking ties."""
    return F.struct(time, ARRIVAL_COLUMN)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    *aggregates: Column,
    order: Column | str = ARRIVAL_COLUMN,
) -> DataFrame:
    """One row per key: ``columns`` of its lowest-ordered row, and ``aggregates`` over all of its rows.

    Null keys are equal to each other. ``order`` must be unique within a key for a repeatable result.
    """
    grouped = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), order).alias("_first"), *aggregates
    )
    return grouped.select(
        *("_first.*" if name == "_first" else name for name in grouped.columns)
    )


def get_first_arrivals(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """The distinct ``keys``, each with its lowest arrival number, for wide keys that seldom repeat.

    Reducing such rows before the shuffle saves nothing, and makes a task hold all that it reads. So they are
    first dealt over as many tasks as their number calls for, by ``spread_by``: a few of the keys, none
    floating-point, that tell most rows apart. Only floods of rows that are equal in those, which would meet
    in one task, are reduced where they lie. Counting the rows and finding the floods runs a job at once.
    """

    def distinct(some: DataFrame) -> DataFrame:
        return some.groupBy(*keys).agg(F.min(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN))

    bucket = F.pmod(F.xxhash64(*spread_by), HOT_KEY_BUCKETS)
    counts = dict(rows.groupBy(bucket).count().collect())
    total = sum(counts.values())
    floods = [
        number
        for number, count in counts.items()
        if count > 2 * total / HOT_KEY_BUCKETS + HOT_KEY_ROW_THRESHOLD
    ]
    tasks = max(
        ceil(total / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )
    dealt = rows.filter(~bucket.isin(floods)).repartition(tasks, *spread_by)
    return distinct(dealt).union(distinct(rows.filter(bucket.isin(floods))))
