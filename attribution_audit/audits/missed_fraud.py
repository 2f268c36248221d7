"""Audits of fraud that the tracker detected but the published report omits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    conversion_bit,
    all_not_null,
    is_placeholder_id,
    is_fraud,
)
from attribution_audit.functions.measures import min_if
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.plans.conversions import (
    attribution_model_predicates,
    region_predicates,
    scope_conversions,
)
from attribution_audit.plans.devices import flag_fraud_by_view
from attribution_audit.plans.verdicts import (
    scope_by_export_region,
    get_first_verdicts,
    number_export_rows,
    scope_period_verdicts,
    scope_verdicts,
)
from attribution_audit.schemas import DEVICE_KEYS, PLATFORM_KEYS, SLICE_KEYS
from attribution_audit.settings import (
    DEFAULT_SETTINGS,
    EXPORT_ROW_LIMIT,
    ReportSettings,
)
from attribution_audit.sources.tables import read_events, read_fraud

ROW_LIMITS = (100, 1_000, EXPORT_ROW_LIMIT)


def find_unmatched_verdicts(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the fraud verdicts with no matching conversion in a report variant, with the ``cause``.

    The cause is ``filtered_out`` if a filter dropped the conversion, ``event_missing`` if the device is
    known but has no such event, or ``device_unknown`` if the device is absent from the event feed. Events
    are aggregated to a few conversion bitmasks per device, which is enough to distinguish these cases.
    """
    event_bit = conversion_bit(settings.conversions)
    in_shards = PeriodBounds.of(settings.period).hold_shard()
    regions = region_predicates(settings)
    models = attribution_model_predicates(settings)
    counted_masks = {
        model: F.map_from_arrays(
            F.lit(list(regions)),
            F.array(
                *(
                    F.bit_or(F.when(in_shards & in_region & is_attributed, event_bit))
                    for in_region in regions.values()
                )
            ),
        )
        for model, is_attributed in models.items()
    }
    devices = events.groupBy(*DEVICE_KEYS).agg(
        F.bit_or(event_bit).alias("seen"),
        *(masks.alias(f"counted_{model}") for model, masks in counted_masks.items()),
    )

    model_structs = (
        F.struct(
            F.lit(model).alias("model"),
            F.col(f"counted_{model}")[F.col("region")].alias("counted"),
        )
        for model in models
    )
    cause = (
        F.when(F.col("seen").isNull(), "device_unknown")
        .when(F.col("seen").bitwiseAND(event_bit) == 0, "event_missing")
        .otherwise("filtered_out")
    )
    return (
        lookup_join(
            get_first_verdicts(fraud, settings).filter(is_fraud()),
            devices,
            DEVICE_KEYS,
            "left",
        )
        .select("*", F.inline(F.array(*model_structs)))
        .filter(F.zeroifnull("counted").bitwiseAND(event_bit) == 0)
        .select(
            *SLICE_KEYS,
            "device_id",
            ARRIVAL_COLUMN,
            "fraud_reason",
            cause.alias("cause"),
        )
    )


def measure_row_limit_impact(
    events: DataFrame,
    fraud: DataFrame,
    settings: ReportSettings,
    row_limits: Sequence[int] = ROW_LIMITS,
) -> DataFrame:
    """Count the fraud reported as clean when the export is truncated, per row limit and slice.

    Truncation keeps the earliest arrivals, so a device either keeps its first verdict or has none. A single
    reconciliation that records each verdict's row number in the export therefore covers every limit.
    """
    all_verdicts = scope_period_verdicts(fraud, settings)
    numbered = number_export_rows(all_verdicts, max(row_limits)).unionByName(
        all_verdicts.labelled(), allowMissingColumns=True
    )
    devices = reconcile(
        scope_conversions(events, settings),
        scope_by_export_region(numbered, settings),
        ["partner"],
        ["fraud_reason", "position"],
        verdict_order=F.struct(ARRIVAL_COLUMN, F.col("position").isNull()),
    ).filter(all_not_null("partner"))

    counts_by_limit = (
        F.struct(
            F.lit(limit).cast("bigint").alias("row_cap"),
            F.count_if(is_fraud() & (F.col("position") <= limit)).alias("capped"),
        )
        for limit in row_limits
    )
    partner_counts = devices.groupBy(*SLICE_KEYS, "partner").agg(
        F.count("*").alias("total"),
        F.count_if(is_fraud()).alias("full"),
        F.array(*counts_by_limit).alias("caps"),
    )
    hidden_count = F.col("full") - F.col("capped")
    return (
        partner_counts.select("*", F.inline("caps"))
        .groupBy("row_cap", *SLICE_KEYS)
        .agg(
            F.sum("total").alias("total"),
            F.sum("full").alias("fraud_full"),
            F.sum("capped").alias("fraud_capped"),
            F.sum(hidden_count).alias("fraud_hidden"),
            F.count_if(hidden_count > 0).alias("partners_affected"),
        )
    )


def find_fraud_restatements(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the partners whose flagged devices have changed since the last day of the period."""
    views = {
        "close": F.col("detection_date") <= settings.period.end,
        "final": F.lit(True),
    }
    devices = flag_fraud_by_view(
        scope_conversions(events, settings), scope_verdicts(fraud, settings), views
    )
    is_fraud_at_close, is_fraud_final = map(F.col, views)
    return (
        devices.groupBy(*SLICE_KEYS, "partner")
        .agg(
            F.count("*").alias("total"),
            F.count_if(is_fraud_at_close).alias("fraud_at_close"),
            F.count_if(is_fraud_final).alias("fraud_final"),
            F.count_if(is_fraud_final & ~is_fraud_at_close).alias("newly_flagged"),
            F.count_if(is_fraud_at_close & ~is_fraud_final).alias("cleared"),
        )
        .filter(F.col("newly_flagged") + F.col("cleared") > 0)
    )


def find_cross_event_fraud(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return credited conversions counted as clean although another conversion on the same device is fraud."""
    devices = reconcile(
        scope_conversions(events, settings),
        scope_verdicts(fraud, settings),
        ["partner"],
        ["fraud_reason", "detection_date"],
    ).filter(~is_placeholder_id("device_id"))
    # A device has at most one row per conversion name here, which bounds the window partition and list sizes.
    device_window = Window.partitionBy("device_id", *PLATFORM_KEYS)
    enriched = devices.withColumns(
        {
            "fraud_events": F.collect_list(
                F.when(is_fraud(), F.col("event_name"))
            ).over(device_window),
            "fraud_partners": F.collect_list(F.when(is_fraud(), F.col("partner"))).over(
                device_window
            ),
            "first_detected": min_if(is_fraud(), "detection_date").over(device_window),
        }
    )
    return enriched.filter(
        all_not_null("partner") & ~is_fraud() & (F.size("fraud_events") > 0)
    ).select(
        *SLICE_KEYS,
        "device_id",
        "partner",
        F.array_join(F.sort_array("fraud_events"), ",").alias("flagged_events"),
        "first_detected",
        F.array_contains("fraud_partners", F.col("partner")).alias("same_partner"),
    )


def unmatched_fraud(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the fraud verdicts that the report drops because they match no counted conversion."""
    return find_unmatched_verdicts(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def fraud_cap_impact(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much fraud a row limit on the export would hide."""
    return measure_row_limit_impact(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def report_restatement(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how verdicts detected after the month closed change each partner's fraud count."""
    return find_fraud_restatements(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def cross_event_fraud(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find clean conversions from devices that are flagged on another conversion."""
    return find_cross_event_fraud(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )
