"""Data quality checks on the report's keys: inconsistent partner names and shared placeholder device IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    is_placeholder_id,
    is_conversion,
)
from attribution_audit.functions.measures import min_if
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.schemas import DEVICE_EVENT_KEYS, SLICE_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sources.tables import read_events


def find_partner_name_variants(events: DataFrame) -> DataFrame:
    """Find partner names that differ from a more frequent one only in case, accents, Unicode form or space padding."""
    name_counts = (
        events.filter(is_conversion())
        .groupBy(credited_partner())
        .agg(F.count("*").alias("conversion_rows"))
        .filter(all_not_null("partner"))
    )
    name_window = Window.partitionBy(F.collate(F.trim("partner"), "UNICODE_CI_AI"))
    frequency_window = name_window.orderBy(F.desc("conversion_rows"), "partner")
    return name_counts.withColumns(
        {
            "usual_spelling": F.first("partner").over(frequency_window),
            "usual_rows": F.first("conversion_rows").over(frequency_window),
        }
    ).filter(F.col("partner") != F.col("usual_spelling"))


def count_placeholder_id_installs(
    events: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count each partner's converting installs with a placeholder ID, and how many the report includes.

    The report treats all rows with the same placeholder ID as one device. Distinct install times
    indicate the actual number of devices, and therefore how much credit the partner loses.
    """
    conversions = scope_conversions(
        events.filter(is_placeholder_id("device_id")), settings
    )
    installs = conversions.aggregate(
        ["install_time", *DEVICE_EVENT_KEYS, "partner"],
        lambda in_scope: [min_if(in_scope, ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN)],
    )
    install_counts = installs.groupBy(*SLICE_KEYS, "device_id", "partner").agg(
        F.count("*").alias("installs"), F.min(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN)
    )
    is_earliest = F.col(ARRIVAL_COLUMN) == F.min(ARRIVAL_COLUMN).over(
        Window.partitionBy(*SLICE_KEYS, "device_id")
    )
    return (
        install_counts.withColumn("wins", is_earliest)
        .groupBy(*SLICE_KEYS, "partner")
        .agg(F.sum("installs").alias("installs"), F.count_if("wins").alias("counted"))
        .withColumn("hidden", F.col("installs") - F.col("counted"))
    )


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split one partner's metrics across several report rows."""
    return find_partner_name_variants(read_events(spark, data_dir))


def placeholder_id_impact(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the conversions that each partner loses because devices share a placeholder ID."""
    return count_placeholder_id_installs(read_events(spark, data_dir), settings)
