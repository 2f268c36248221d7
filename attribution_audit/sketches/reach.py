"""Estimate unique converting devices using HyperLogLog sketches.

Distinct counts are not additive, but sketches are mergeable. Sketches are therefore built once
at the finest grain, and every rollup merges only a few kilobytes per group.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    is_conversion,
)
from attribution_audit.functions.periods import month_start
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import new_temp_folder
from attribution_audit.sources.tables import read_events

# 2^14 registers: about 8 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
ROLLING_DAYS = 30

NETWORK_KEYS = ("os", "media_source")


def _device_sketch() -> Column:
    # Sketches ignore empty strings, so IDs are hashed first.
    return F.hll_sketch_agg(F.xxhash64(*DEVICE_KEYS), SKETCH_BITS).alias("sketch")


def estimate_partner_reach(events: DataFrame) -> DataFrame:
    """Return exact delivery counts and approximate device counts by partner and month, with subtotals and a total."""
    monthly_sketches = (
        events.withColumn("partner", credited_partner())
        .filter(is_conversion() & all_not_null("device_id", "event_time", "partner"))
        .groupBy("partner", month_start("event_time").alias("event_month"))
        .agg(F.count("*").alias("deliveries"), _device_sketch())
    )
    grain = F.get(
        F.lit(["partner_month", "partner", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        monthly_sketches.cube("partner", "event_month")
        .agg(
            grain.alias("grain"),
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
        .select("grain", "partner", "event_month", "deliveries", "devices")
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one ``sketch`` of converting devices per network and day."""
    return (
        events.filter(
            is_conversion() & all_not_null("device_id", "media_source", "event_time")
        )
        .groupBy(*NETWORK_KEYS, F.to_date("event_time").alias("event_day"))
        .agg(_device_sketch())
    )


def estimate_rolling_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each network's unique devices per day and over a trailing 30-day window."""
    window = (
        Window.partitionBy(*NETWORK_KEYS)
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
    return daily_sketches.select(
        *NETWORK_KEYS,
        "event_day",
        F.count("*").over(window).alias("active_days"),
        F.hll_sketch_estimate("sketch").alias("devices_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "devices_30d"
        ),
    )


def approx_partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique converting devices per partner and month, with subtotals."""
    return estimate_partner_reach(read_events(spark, data_dir))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches per network, then estimate rolling 30-day reach from the stored sketches alone."""
    sketch_table = StoredTable(
        spark, output or new_temp_folder(spark, "daily-sketches")
    )
    sketch_table.replace(build_daily_sketches(read_events(spark, data_dir)))
    return estimate_rolling_reach(sketch_table.read())
