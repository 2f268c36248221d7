"""As-of join that matches each row to the nearest candidate in time, without generating all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.functions.times import HOUR, seconds, time_bucket_index
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.sinks.workspace import materialize


def join_nearest_in_time(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    tolerance_seconds: int,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Add ``nearest``: the timestamp, ``ingest_seq`` and ``columns`` of the closest candidate with equal keys.

    It is null if no candidate is within the tolerance in either direction. Ties are broken by arrival order.
    Null keys match each other; null timestamps never match.

    Both sides are reduced to one row per key and timestamp. Neighbours are then found within each time
    slot, and across slots using one summary row per slot, so a hot key is partitioned by slot.
    """
    has_timestamp = F.col(time_col).isNotNull()
    probes = df.filter(has_timestamp).select(
        *keys, time_col, F.lit(True).alias("asked")
    )
    matching_candidates = lookup_join(
        candidates.filter(has_timestamp),
        probes.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    timeline = materialize(
        matching_candidates.select(
            *keys,
            time_col,
            F.struct(time_col, ARRIVAL_COLUMN, *columns).alias("candidate")
        )
        .unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.min("candidate").alias("candidate"), F.bool_or("asked").alias("asked"))
        .withColumn("slot", time_bucket_index(F.col(time_col), slot_seconds)),
        "moments",
    )

    slot_keys = [*keys, "slot"]
    in_slot_neighbours = timeline.withColumns(
        {
            "before": _last_non_null(
                "candidate", slot_keys, F.asc(time_col), Window.currentRow
            ),
            "after": _last_non_null(
                "candidate", slot_keys, F.desc(time_col), Window.currentRow
            ),
        }
    ).filter("asked")
    cross_slot_neighbours = (
        timeline.groupBy(*slot_keys)
        .agg(
            F.min("candidate").alias("first"),
            F.max("candidate").alias("last"),
            F.bool_or("asked").alias("asked"),
        )
        .withColumns(
            {
                "before_slot": _last_non_null("last", keys, F.asc("slot"), -1),
                "after_slot": _last_non_null("first", keys, F.desc("slot"), -1),
            }
        )
        .filter("asked")
        .select(*slot_keys, "before_slot", "after_slot")
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = F.abs(candidate[time_col] - F.col(time_col))
        sort_key = F.struct(
            distance.alias("distance"),
            candidate[ARRIVAL_COLUMN].alias("arrival"),
            candidate.alias("candidate"),
        )
        return F.when(distance <= seconds(tolerance_seconds), sort_key)

    nearest = F.least(
        build_sort_key(F.coalesce("before", "before_slot")),
        build_sort_key(F.coalesce("after", "after_slot")),
    )
    matches = lookup_join(in_slot_neighbours, cross_slot_neighbours, slot_keys).select(
        *keys, time_col, nearest["candidate"].alias("nearest")
    )
    return lookup_join(df, matches, [*keys, time_col], "left")


def _last_non_null(
    column: str, partition_keys: Sequence[str], order: Column, frame_end: int
) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return F.last(column, ignorenulls=True).over(window)
