"""Individual stages of the monthly report as DataFrames, for tracing how a metric is derived. Nothing is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions import csv_text
from attribution_audit.functions.events import is_conversion, within_window
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.functions.shards import shard_date, shard_token
from attribution_audit.plans.conversions import (
    deduplicate_events,
    region_predicates,
    scope_conversions,
    with_credited_partner,
)
from attribution_audit.plans.devices import (
    ATTACHED_COLUMNS,
    build_device_report,
    partner_segments,
)
from attribution_audit.plans.partners import (
    list_partners,
    count_period_devices,
    summarize,
    to_pivot,
    explode_event_names,
    with_rates,
)
from attribution_audit.plans.verdicts import scope_period_verdicts
from attribution_audit.schemas import (
    EXTRA_FRAUD_COLUMNS,
    SOURCE_COLUMNS,
    VARIANT_KEYS,
    VERDICT_COLUMNS,
)
from attribution_audit.settings import (
    ALL_COUNTRIES,
    DEFAULT_SETTINGS,
    NEW_MODEL,
    OLD_MODEL,
    ReportSettings,
)
from attribution_audit.sources.downloads import (
    parse_download_records,
    validate_downloads,
)
from attribution_audit.sources.tables import read_downloads, read_events, read_fraud


def scan_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events with the token and date parsed from their shard suffix."""
    return read_events(spark, data_dir).withColumns(
        {"shard_token": shard_token(), "shard_date": shard_date()}
    )


def shard_date_range(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return events from the shards that cover the reporting period."""
    return read_events(spark, data_dir).filter(
        PeriodBounds.of(settings.period).hold_shard()
    )


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tracker's source columns from the events table."""
    return read_events(spark, data_dir).select(*SOURCE_COLUMNS)


def filter_conversions(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the conversion events that partners are paid for."""
    return read_events(spark, data_dir).filter(is_conversion(settings.conversions))


def filter_country(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return events from the configured country."""
    return read_events(spark, data_dir).filter(
        region_predicates(settings)[settings.country]
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were delivered more than once."""
    return deduplicate_events(read_events(spark, data_dir))


def conversion_window(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return conversions that occurred before the end of their install's conversion window."""
    return filter_conversions(spark, data_dir, settings).filter(
        within_window(settings.window_days)
    )


def fill_partner(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all events, falling back to the integrated network where the partner is missing."""
    return with_credited_partner(read_events(spark, data_dir), settings)


def report_variants(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the period's conversions, including duplicates, with one row per matching report variant."""
    return scope_conversions(read_events(spark, data_dir), settings).labelled()


def _filter_by_model(variants: DataFrame, model: str) -> DataFrame:
    return variants.filter(
        (F.col("region") == ALL_COUNTRIES) & (F.col("model") == model)
    ).drop(*VARIANT_KEYS)


def attribute_old(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return conversions for the period's install cohort (the OLD attribution model)."""
    return _filter_by_model(report_variants(spark, data_dir, settings), OLD_MODEL)


def attribute_new(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return conversions within both the period and their conversion window (the NEW attribution model)."""
    return _filter_by_model(report_variants(spark, data_dir, settings), NEW_MODEL)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header name in the valid downloads with its normalized name and occurrence count."""
    valid_downloads = validate_downloads(read_downloads(spark, data_dir)).filter(
        F.col("problem").isNull()
    )
    raw_headers = F.transform(
        csv_text.fields(csv_text.extract_header(F.col("csv_text"))), csv_text.unquote
    )
    headers = valid_downloads.select(
        F.inline(F.arrays_zip(raw_headers, "header")).alias("spelling", "column_name")
    )
    return headers.groupBy("spelling", "column_name").agg(
        F.count("*").alias("occurrences")
    )


def scan_fraud_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded records as strings, with every verdict column present in their file."""
    records = parse_download_records(
        read_downloads(spark, data_dir), list(VERDICT_COLUMNS)
    )
    return records.select(
        "file_id", "record_no", "os", "export_region", *VERDICT_COLUMNS
    )


def drop_fraud_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested verdicts without their PII and technical columns."""
    return read_fraud(spark, data_dir).drop(*EXTRA_FRAUD_COLUMNS)


def fraud_export_scope(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return verdicts on the period's conversions, with one row per matching region."""
    return scope_period_verdicts(
        drop_fraud_columns(spark, data_dir), settings
    ).labelled()


def project_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the verdict columns used by the device table."""
    return read_fraud(spark, data_dir).select("os", "device_id", *ATTACHED_COLUMNS)


def split_by_event(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count event and fraud rows per platform and conversion event."""
    events = read_events(spark, data_dir).select(
        "os", "event_name", F.lit(True).alias("is_event")
    )
    verdicts = read_fraud(spark, data_dir).select(
        "os", "event_name", F.lit(False).alias("is_event")
    )
    return (
        events.unionByName(verdicts)
        .filter(is_conversion(settings.conversions))
        .groupBy("os", "event_name")
        .agg(
            F.count_if("is_event").alias("event_rows"),
            F.count_if(~F.col("is_event")).alias("fraud_rows"),
        )
    )


def join_fraud(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each variant's unique converting devices to their fraud verdicts."""
    return build_device_report(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def _filter_by_segment(devices: DataFrame, segment: str) -> DataFrame:
    return partner_segments(devices).filter(F.col("segment") == segment).drop("segment")


def segment_all(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all devices attributed to a partner."""
    return _filter_by_segment(join_fraud(spark, data_dir, settings), "All")


def segment_fraud(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return attributed devices that have a fraud reason."""
    return _filter_by_segment(join_fraud(spark, data_dir, settings), "Fraud")


def segment_organic_fraud(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return attributed devices that the tracker classifies as organic."""
    return _filter_by_segment(join_fraud(spark, data_dir, settings), "OrganicFraud")


def segment_clean(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return attributed devices that have no fraud reason."""
    return _filter_by_segment(join_fraud(spark, data_dir, settings), "Clean")


def distinct_partners(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct partners for each variant and platform."""
    return list_partners(scope_conversions(read_events(spark, data_dir), settings))


def partner_event_grid(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary's row keys: every combination of listed partner and conversion event."""
    return explode_event_names(
        distinct_partners(spark, data_dir, settings), settings.conversions
    )


def partner_counts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count fraud, organic, clean and total devices per partner and event."""
    return count_period_devices(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def partner_fraud_rates(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each partner's device counts and both fraud rates."""
    return with_rates(partner_counts(spark, data_dir, settings))


def partner_summary(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each partner's device counts, fraud rates and rank."""
    return summarize(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings
    )


def partner_pivot(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the summary by event, with one row per partner."""
    pivot = to_pivot(partner_summary(spark, data_dir, settings), settings.conversions)
    return pivot.filter(~F.col("is_total")).drop("is_total")


def pivot_total_row(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the total row of each platform's pivot table."""
    return (
        to_pivot(partner_summary(spark, data_dir, settings), settings.conversions)
        .filter("is_total")
        .drop("is_total")
    )
