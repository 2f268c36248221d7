"""Row count reconciliation between the event feed and each report variant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_conversion, is_fraud
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import label_columns
from attribution_audit.plans.conversions import (
    attribution_model_predicates,
    region_predicates,
    scope_conversions,
)
from attribution_audit.plans.verdicts import scope_verdicts
from attribution_audit.schemas import PLATFORM_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sources.tables import read_events, read_fraud

REPEAT_DEVICE_OUTCOME = "repeat_device"


def build_row_count_waterfall(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count the rows dropped at each step and the remaining rows by outcome, per variant and platform.

    Every row that passes the filters is first counted as a duplicate. The rows retained by deduplication are
    then reassigned to their actual outcomes, which avoids joining the duplicates back to the retained rows.
    """
    devices = reconcile(
        scope_conversions(events, settings),
        scope_verdicts(fraud, settings),
        ["partner"],
        ["fraud_reason"],
    )
    outcome = (
        F.when(F.col("partner").isNull(), "no_partner")
        .when(is_fraud(), "fraud")
        .otherwise("clean")
    )
    retained_counts = devices.groupBy(
        *PLATFORM_KEYS, outcome.alias("counted_as")
    ).count()
    adjustments = F.stack(
        F.lit(2), "counted_as", "count", F.lit(REPEAT_DEVICE_OUTCOME), -F.col("count")
    ).alias("outcome", "count")
    return (
        _count_filter_outcomes(events, settings)
        .unionByName(retained_counts.select(*PLATFORM_KEYS, adjustments))
        .groupBy(*PLATFORM_KEYS, "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def _count_filter_outcomes(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Count rows by the first filter that drops them. Rows that pass every filter count as duplicates."""
    outcomes = []
    for region, in_region in region_predicates(settings).items():
        for model, is_attributed in attribution_model_predicates(settings).items():
            filters = {
                "outside_shards": PeriodBounds.of(settings.period).hold_shard(),
                "not_conversion": is_conversion(settings.conversions),
                "other_country": in_region,
                "not_attributed": is_attributed,
                REPEAT_DEVICE_OUTCOME: F.lit(False),
            }
            passed_previous = F.lit(True)
            for outcome, predicate in filters.items():
                dropped_count = F.count_if(passed_previous) - F.count_if(
                    passed_previous & predicate
                )
                labels = label_columns(
                    {"region": region, "model": model, "outcome": outcome}
                )
                outcomes.append(F.struct(*labels, dropped_count.alias("count")))
                passed_previous &= predicate
    return (
        events.groupBy("os")
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("os", F.inline("outcomes"))
    )


def attribution_waterfall(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down event row counts by drop reason or final outcome for each report variant."""
    return build_row_count_waterfall(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )
