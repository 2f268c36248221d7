"""Row-level audits of the fraud feed: verdict-to-event matching and verdict change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_conversion
from attribution_audit.functions.times import DAY, seconds_between
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.nearest import join_nearest_in_time
from attribution_audit.operators.streaks import assign_streak_numbers
from attribution_audit.plans.devices import OUTCOME_COLUMNS
from attribution_audit.schemas import DEVICE_EVENT_KEYS
from attribution_audit.sources.tables import read_events, read_fraud


def match_nearest_events(
    fraud: DataFrame, events: DataFrame, tolerance_seconds: int = DAY
) -> DataFrame:
    """Match each verdict to the nearest event with the same device and name, comparing timestamps and partners."""
    named_events = events.filter(all_not_null("event_name"))
    matched = join_nearest_in_time(
        fraud,
        named_events,
        DEVICE_EVENT_KEYS,
        "event_time",
        ["partner"],
        tolerance_seconds,
    )
    return matched.select(
        F.col(ARRIVAL_COLUMN).alias("fraud_seq"),
        F.col(f"nearest.{ARRIVAL_COLUMN}").alias("event_seq"),
        seconds_between("nearest.event_time", "event_time").alias("offset_seconds"),
        F.when(
            all_not_null("nearest"),
            F.col("partner").eqNullSafe(F.col("nearest.partner")),
        ).alias("same_partner"),
    )


def build_verdict_history(fraud: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per device and event, with one row per run of consecutive identical verdicts."""
    verdicts = fraud.filter(is_conversion()).select(
        *DEVICE_EVENT_KEYS, ARRIVAL_COLUMN, *OUTCOME_COLUMNS, "detection_date"
    )
    is_current = F.bool_or(F.col("next_arrival").isNull())
    return (
        assign_streak_numbers(verdicts, DEVICE_EVENT_KEYS, OUTCOME_COLUMNS)
        .groupBy(
            "os",
            "event_name",
            "device_id",
            F.col("streak_no").alias("version_no"),
            *OUTCOME_COLUMNS,
        )
        .agg(
            F.min(ARRIVAL_COLUMN).alias("from_seq"),
            F.when(~is_current, F.max("next_arrival")).alias("until_seq"),
            is_current.alias("is_current"),
            F.count("*").alias("record_count"),
            F.min("detection_date").alias("first_detected"),
        )
    )


def fraud_nearest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fraud record to its nearest event within a one-day tolerance."""
    return match_nearest_events(
        read_fraud(spark, data_dir), read_events(spark, data_dir)
    )


def fraud_verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the verdict changes hidden by the report's keep-first deduplication."""
    return build_verdict_history(read_fraud(spark, data_dir))
