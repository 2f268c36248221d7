"""Sensitivity of partner credit to the attribution model, conversion window and tie-breaking rule."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_fraud
from attribution_audit.functions.measures import min_if
from attribution_audit.functions.times import interval_since_calendar_start
from attribution_audit.operators.firsts import ARRIVAL_COLUMN, first_value_where
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.plans.conversions import (
    attribution_model_predicates,
    region_predicates,
    filter_period_conversions,
    scope_conversions,
    with_credited_partner,
)
from attribution_audit.plans.devices import get_credited_devices
from attribution_audit.plans.verdicts import scope_verdicts
from attribution_audit.schemas import (
    DEVICE_EVENT_KEYS,
    PLATFORM_KEYS,
    SLICE_KEYS,
    VARIANT_KEYS,
)
from attribution_audit.settings import (
    DEFAULT_SETTINGS,
    NEW_MODEL,
    OLD_MODEL,
    ReportSettings,
)
from attribution_audit.sources.tables import read_events, read_fraud

CANDIDATE_WINDOW_DAYS = (1, 3, 7, 14, 30, 60, 90)

# Rows are pre-aggregated to one claim per partner before claims are compared. This bounds each
# conversion's window partition by the number of partners, regardless of the device's event count.
CLAIM_KEY = (*DEVICE_EVENT_KEYS, "partner")
CONVERSION_KEY = (*DEVICE_EVENT_KEYS, *VARIANT_KEYS)


def compare_models(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count the devices credited to each partner by both attribution models and by only one."""
    is_model = {"new": F.col("model") == NEW_MODEL, "old": F.col("model") == OLD_MODEL}
    model_window = Window.partitionBy(*DEVICE_EVENT_KEYS, "region").orderBy("model")
    devices = get_credited_devices(
        events, fraud, settings, verdict_columns=["fraud_reason"]
    ).withColumn(
        "other_partner",
        F.coalesce(
            F.lead("partner").over(model_window), F.lag("partner").over(model_window)
        ),
    )
    models_agree = F.col("other_partner").eqNullSafe(F.col("partner"))
    return devices.groupBy("region", "os", "event_name", "partner").agg(
        F.count_if(is_model["new"] & models_agree).alias("in_both"),
        F.count_if(is_model["new"] & ~models_agree).alias("new_only"),
        F.count_if(is_model["old"] & ~models_agree).alias("old_only"),
        F.count_if(
            is_model["new"] & ~models_agree & all_not_null("other_partner")
        ).alias("switched_in"),
        F.count_if(is_model["new"] & is_fraud()).alias("fraud_new"),
        F.count_if(is_model["old"] & is_fraud()).alias("fraud_old"),
    )


def find_credit_conflicts(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Count contested conversions per winning and losing partner, and how often the loser's event was earlier."""
    claims = scope_conversions(events, settings).aggregate(
        CLAIM_KEY,
        lambda in_scope: [
            min_if(in_scope, ARRIVAL_COLUMN).alias("first_arrival"),
            first_value_where("event_time", in_scope).alias("first_time"),
            min_if(in_scope, "event_time").alias("earliest_time"),
        ],
    )
    claims_window = Window.partitionBy(*CONVERSION_KEY).orderBy("first_arrival")
    losing_claims = claims.withColumns(
        {
            "winner": F.first("partner").over(claims_window),
            "winning_time": F.first("first_time").over(claims_window),
        }
    ).filter(all_not_null("partner") & ~F.col("partner").eqNullSafe(F.col("winner")))
    return losing_claims.groupBy(
        *PLATFORM_KEYS, "winner", F.col("partner").alias("loser")
    ).agg(
        F.count("*").alias("conversions"),
        F.count_distinct(F.struct("device_id")).alias("devices"),
        F.count_if(F.col("earliest_time") < F.col("winning_time")).alias(
            "loser_earlier"
        ),
    )


def compare_credit_rules(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Compute each partner's credit under first-arrival, earliest-event, last-touch and even-split attribution."""

    def nulls_last(key: Column) -> Column:
        return F.struct(key.isNull().alias("unknown"), key.alias("key"), ARRIVAL_COLUMN)

    rule_sort_keys = {
        "by_arrival": F.col(ARRIVAL_COLUMN),
        "by_event_time": nulls_last(F.col("event_time")),
        "by_last_touch": nulls_last(
            -interval_since_calendar_start(F.col("attributed_touch_time"))
        ),
    }
    claims = scope_conversions(events.withColumns(rule_sort_keys), settings).aggregate(
        CLAIM_KEY,
        lambda in_scope: [
            min_if(in_scope, rule).alias(rule) for rule in rule_sort_keys
        ],
    )
    claims_window = Window.partitionBy(*CONVERSION_KEY)
    resolved_claims = claims.select(
        *SLICE_KEYS,
        "partner",
        *(
            (F.col(rule) == F.min(rule).over(claims_window)).alias(rule)
            for rule in rule_sort_keys
        ),
        F.count("*").over(claims_window).alias("claimants"),
    )
    return resolved_claims.groupBy(*SLICE_KEYS, "partner").agg(
        *(F.count_if(rule).alias(rule) for rule in rule_sort_keys),
        F.sum(1 / F.col("claimants")).alias("shared_evenly"),
    )


def compare_conversion_windows(
    events: DataFrame,
    fraud: DataFrame,
    settings: ReportSettings,
    window_days: Sequence[int] = CANDIDATE_WINDOW_DAYS,
) -> DataFrame:
    """Count each partner's total and fraudulent devices under the NEW model for each value in ``window_days``."""
    predicates = {
        days: attribution_model_predicates(replace(settings, window_days=days))[
            NEW_MODEL
        ]
        for days in window_days
    }
    conversions = (
        ScopedRows.whole(
            with_credited_partner(filter_period_conversions(events, settings), settings)
        )
        .split("window_days", predicates)
        .split("region", region_predicates(settings))
    )
    return (
        reconcile(
            conversions, scope_verdicts(fraud, settings), ["partner"], ["fraud_reason"]
        )
        .filter(all_not_null("partner"))
        .groupBy("window_days", "region", "os", "event_name", "partner")
        .agg(F.count("*").alias("total"), F.count_if(is_fraud()).alias("fraud"))
    )


def model_comparison(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain the difference between each partner's NEW and OLD totals by comparing device-level attribution."""
    return compare_models(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def partner_credit_conflicts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the winning and losing partners for conversions claimed by more than one partner."""
    return find_credit_conflicts(read_events(spark, data_dir), settings)


def credit_rule_comparison(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each partner's device count under four rules for resolving conflicting claims."""
    return compare_credit_rules(read_events(spark, data_dir), settings)


def conversion_window_sensitivity(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how a shorter or longer conversion window would change each partner's counts."""
    return compare_conversion_windows(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )
