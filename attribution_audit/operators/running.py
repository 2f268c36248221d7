"""Running totals and row numbers over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.lookup import lookup_join

# ingest_seq is unique, so a block of this many consecutive values holds at most this many rows.
ARRIVALS_PER_BLOCK = 1 << 20


def arrival_block(block_size: int = ARRIVALS_PER_BLOCK) -> Column:
    """Return a block index that is non-decreasing in arrival order."""
    return F.expr(f"{ARRIVAL_COLUMN} div {block_size:d}")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    weight: Column | None = None,
    up_to: int | None = None,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each key, and the key's ``group_total``.

    The weight defaults to 1, which makes ``running`` the row number. ``block`` splits the ordered rows
    into contiguous ranges and must be non-decreasing in ``order``. Blocks are summed independently
    and in parallel; only their totals, one row each, pass through a window over the whole key.

    With ``up_to``, which requires positive weights, only rows up to that running total are returned,
    and blocks beyond it are never sorted.
    """
    weighted = df.withColumns(
        {"_block": block, "_weight": F.lit(1) if weight is None else weight}
    )
    block_keys = [*keys, "_block"]

    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        weighted.groupBy(*block_keys)
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *block_keys,
            (F.sum("_size").over(cumulative_window) - F.col("_size")).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_total"),
        )
    )
    if up_to is not None:
        offsets = offsets.filter(F.col("_offset") < up_to)

    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    cumulative_sum = F.col("_offset") + F.sum("_weight").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = lookup_join(weighted, offsets, block_keys).withColumn(
        "running", cumulative_sum
    )
    if up_to is not None:
        totals = totals.filter(F.col("running") <= up_to)
    return totals.drop("_block", "_weight", "_offset")
