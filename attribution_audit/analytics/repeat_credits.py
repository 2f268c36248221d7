"""Detection of conversions paid for more than once because reports deduplicate devices only within a month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_placeholder_id, is_fraud
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.plans.backfill import (
    MONTH_COLUMN,
    get_requested_months,
    scope_months,
)
from attribution_audit.schemas import DEVICE_EVENT_KEYS, SLICE_KEYS, VARIANT_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, Period, ReportSettings
from attribution_audit.sources.tables import read_events, read_fraud, read_runs


def find_repeat_credits(
    events: DataFrame,
    fraud: DataFrame,
    months: Sequence[Period],
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find clean, credited conversions that were already credited to any partner earlier in ``months``.

    Each row includes the ``earlier_credits`` count and the month, arrival sequence and partner of the first credit.
    Placeholder IDs are excluded because many devices share them.
    """
    has_valid_id = ~is_placeholder_id("device_id")
    conversions, verdicts = scope_months(
        events.filter(has_valid_id), fraud.filter(has_valid_id), months, settings
    )
    devices = reconcile(
        conversions,
        verdicts,
        [ARRIVAL_COLUMN, "partner"],
        ["fraud_reason"],
        [*DEVICE_EVENT_KEYS, MONTH_COLUMN],
    )
    # Each window partition has at most one row per month, so its size is bounded by the number of months.
    history_window = Window.partitionBy(*DEVICE_EVENT_KEYS, *VARIANT_KEYS).orderBy(
        MONTH_COLUMN
    )
    credits = devices.filter(all_not_null("partner") & ~is_fraud()).select(
        MONTH_COLUMN,
        *SLICE_KEYS,
        "device_id",
        ARRIVAL_COLUMN,
        "partner",
        (F.count("*").over(history_window) - 1).alias("earlier_credits"),
        F.first(MONTH_COLUMN).over(history_window).alias("first_period"),
        F.first(ARRIVAL_COLUMN).over(history_window).alias("first_seq"),
        F.first("partner").over(history_window).alias("first_partner"),
    )
    return credits.filter(F.col("earlier_credits") > 0)


def cross_month_repeat_credits(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find devices whose conversion counts as clean in more than one of the reported months."""
    months = get_requested_months(read_runs(spark, data_dir))
    return find_repeat_credits(
        read_events(spark, data_dir), read_fraud(spark, data_dir), months, settings
    )
