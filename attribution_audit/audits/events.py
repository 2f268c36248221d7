"""Data quality checks on the event feed: validation rule failures, duplicates and late-arriving rows."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    event_fingerprint,
    is_placeholder_id,
    is_conversion,
    is_country_code,
)
from attribution_audit.functions.measures import min_if
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.functions.shards import shard_date
from attribution_audit.settings import CONVERSIONS
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import new_temp_folder
from attribution_audit.sources.tables import read_events


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. The conditions require a ``shard_date`` column."""
    near_miss_pattern = rf"(?i)\A *(?:{'|'.join(map(re.escape, CONVERSIONS))}) *\z"
    return {
        "blank_device": is_placeholder_id("device_id"),
        "missing_time": F.col("install_time").isNull() | F.col("event_time").isNull(),
        "event_before_install": F.col("event_time") < F.col("install_time"),
        "install_before_touch": F.col("install_time") < F.col("attributed_touch_time"),
        "bad_shard": F.col("shard_date").isNull(),
        "event_after_shard": F.to_date("event_time") > F.col("shard_date"),
        "bad_country": F.col("country_code").isNull()
        | ~is_country_code("country_code"),
        "near_miss_name": ~is_conversion()
        & F.col("event_name").rlike(near_miss_pattern),
    }


def failing_events(events: DataFrame) -> DataFrame:
    """Return one row per event that fails validation, with the rule names in ``failed_rules``."""
    rules = _validation_rules()
    failed_rules = F.array_compact(
        F.array(*(F.when(is_invalid, name) for name, is_invalid in rules.items()))
    )
    invalid_events = events.withColumn("shard_date", shard_date()).filter(
        F.greatest(*rules.values())
    )
    return invalid_events.select(*events.columns, failed_rules.alias("failed_rules"))


def count_validation_failures(events: DataFrame) -> DataFrame:
    """Count checked and failed rows per platform and rule, with the ``ingest_seq`` of the first failure."""
    rule_stats = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_invalid).alias("failed_rows"),
            min_if(is_invalid, "ingest_seq").alias("first_seq"),
        )
        for name, is_invalid in _validation_rules().items()
    )
    by_platform = (
        events.withColumn("shard_date", shard_date())
        .groupBy("os")
        .agg(F.array(*rule_stats).alias("rules"))
    )
    return by_platform.select("os", F.inline("rules"))


def profile_deliveries(events: DataFrame) -> DataFrame:
    """Count duplicate rows and late first deliveries per platform and shard date.

    ``missed_close`` counts conversions that arrived after the last shard included in their month's report.
    """
    derived_columns = is_conversion().alias("is_conversion"), F.to_date(
        "event_time"
    ).alias("event_day")
    deduplicated = events.groupBy(event_fingerprint(), "os", *derived_columns).agg(
        F.min_by(shard_date(), "ingest_seq").alias("shard_date")
    )
    after_close = (
        F.col("shard_date") > PeriodBounds.month_of(F.col("event_day")).day_after
    )
    first_deliveries = deduplicated.select(
        "os",
        "shard_date",
        F.lit(True).alias("is_original"),
        F.datediff("shard_date", "event_day").alias("delay"),
        (F.col("is_conversion") & after_close).alias("missed_close"),
    )
    shard_counts = (
        events.groupBy("os", "shard_suffix")
        .count()
        .select("os", shard_date().alias("shard_date"), "count")
    )
    return (
        shard_counts.unionByName(first_deliveries, allowMissingColumns=True)
        .groupBy("os", "shard_date")
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.count("is_original")).alias("copies"),
            F.count_if(F.col("delay") > 0).alias("late_rows"),
            F.greatest(F.max("delay"), F.lit(0)).cast("bigint").alias("max_days_late"),
            F.count_if("missed_close").alias("missed_close"),
        )
    )


def event_quality_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the events that fail each validation rule and quarantine them."""
    events = read_events(spark, data_dir)
    StoredTable(spark, output or new_temp_folder(spark, "failing-events")).replace(
        failing_events(events)
    )
    return count_validation_failures(events)


def shard_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and late-arriving events in each shard."""
    return profile_deliveries(read_events(spark, data_dir))
