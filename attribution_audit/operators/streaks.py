"""Number streaks of consecutive equal values per key (gaps and islands), even for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.operators.running import ARRIVALS_PER_BLOCK, arrival_block
from attribution_audit.sinks.workspace import materialize


def assign_streak_numbers(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    block_size: int = ARRIVALS_PER_BLOCK,
) -> DataFrame:
    """Add ``next_arrival`` and ``streak_no``, which starts at 1 and increments when ``value_columns`` change.

    Comparisons are null-safe. Changes are counted in ingestion order within blocks, so only each
    block's first and last values are compared in the window over the whole key.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(ARRIVAL_COLUMN)
    change_counts = materialize(
        df.withColumns(
            {"_block": arrival_block(block_size), "_value": F.struct(*value_columns)}
        )
        .withColumn("_changed", F.lag("_value").over(block_window) != F.col("_value"))
        .withColumns(
            {
                "_changes": F.count_if("_changed").over(block_window),
                "_next": F.lead(ARRIVAL_COLUMN).over(block_window),
            }
        ),
        "streaks",
    )

    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_offsets = (
        change_counts.groupBy(*block_keys)
        .agg(
            F.min(ARRIVAL_COLUMN).alias("first_arrival"),
            F.min_by("_value", ARRIVAL_COLUMN).alias("first_value"),
            F.max_by("_value", ARRIVAL_COLUMN).alias("last_value"),
            F.max("_changes").alias("changes"),
        )
        .withColumn(
            "continues",
            F.lag("last_value").over(key_window).eqNullSafe(F.col("first_value")),
        )
        .withColumn(
            "new_streaks", F.col("changes") + F.when(F.col("continues"), 0).otherwise(1)
        )
        .select(
            *block_keys,
            (F.sum("new_streaks").over(key_window) - F.col("changes")).alias(
                "_first_streak"
            ),
            F.lead("first_arrival").over(key_window).alias("_next_block"),
        )
    )
    return lookup_join(change_counts, block_offsets, block_keys).select(
        *df.columns,
        (F.col("_first_streak") + F.col("_changes")).alias("streak_no"),
        F.coalesce("_next", "_next_block").alias("next_arrival"),
    )
