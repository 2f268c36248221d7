"""Detect heavy hitters: identifiers with a disproportionate share of events, such as placeholders and bots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null
from attribution_audit.sources.tables import read_events

IDENTIFIER_COLUMNS = ("device_id", "imei", "site_id")

# A value is a heavy hitter if it appears in at least 1/N of the column's non-null rows.
HEAVY_HITTER_DENOMINATOR = 200
NUM_COUNTERS = 1 << 14


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], denominator: int = HEAVY_HITTER_DENOMINATOR
) -> DataFrame:
    """Return each column's heavy hitters, with their row counts and the column's non-null row count.

    The first pass hashes values into a fixed number of counters, like one row of a count-min sketch.
    A heavy hitter's counter always meets the threshold, so the second pass counts only values that
    hash to those counters. The long tail is never shuffled, and the counts are exact.
    """
    values = (
        df.unpivot([], list(columns), "id_kind", "id_value")
        .filter(all_not_null("id_value"))
        .withColumn("counter", F.pmod(F.xxhash64("id_value"), NUM_COUNTERS))
    )
    meets_threshold = F.col("count") * denominator >= F.col("kind_rows")
    heavy_counters = (
        values.groupBy("id_kind", "counter")
        .count()
        .withColumn("kind_rows", F.sum("count").over(Window.partitionBy("id_kind")))
        .filter(meets_threshold)
        .drop("count")
    )
    # Safe to broadcast: at most ``denominator`` counters per column can meet the threshold.
    candidates = values.join(F.broadcast(heavy_counters), ["id_kind", "counter"])
    heavy_hitters = (
        candidates.groupBy("id_kind", "id_value", "kind_rows")
        .count()
        .filter(meets_threshold)
    )
    return heavy_hitters.select(
        "id_kind", "id_value", F.col("count").alias("row_estimate"), "kind_rows"
    )


def approx_heavy_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device IDs, IMEIs and site IDs that appear in at least 0.5% of the events where that column is set."""
    return find_heavy_hitters(read_events(spark, data_dir), IDENTIFIER_COLUMNS)
