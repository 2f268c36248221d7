"""Select the conversions for each report variant and attribute them to partners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    is_conversion,
    within_window,
)
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.operators.firsts import get_first_arrivals
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.schemas import (
    DEVICE_EVENT_KEYS,
    PLATFORM_KEYS,
    SLICE_KEYS,
    SOURCE_COLUMNS,
)
from attribution_audit.settings import (
    ALL_COUNTRIES,
    DEFAULT_SETTINGS,
    NEW_MODEL,
    OLD_MODEL,
    ReportSettings,
)
from attribution_audit.sources.tables import read_events


def region_predicates(settings: ReportSettings) -> dict[str, Column]:
    """Return the event filter for each region. The home country code must match exactly."""
    return {
        ALL_COUNTRIES: F.lit(True),
        settings.country: F.col("country_code") == settings.country,
    }


def attribution_model_predicates(
    settings: ReportSettings, bounds: PeriodBounds | None = None
) -> dict[str, Column]:
    """Return the event filter for each attribution model."""
    bounds = bounds or PeriodBounds.of(settings.period)
    return {
        NEW_MODEL: bounds.hold("event_time") & within_window(settings.window_days),
        OLD_MODEL: bounds.hold("install_time"),
    }


def filter_period_conversions(
    events: DataFrame, settings: ReportSettings, bounds: PeriodBounds | None = None
) -> DataFrame:
    """Return the conversion events in the period's shards, without deduplication."""
    bounds = bounds or PeriodBounds.of(settings.period)
    return events.filter(is_conversion(settings.conversions) & bounds.hold_shard())


def with_credited_partner(events: DataFrame, settings: ReportSettings) -> DataFrame:
    return events.withColumn("partner", credited_partner(settings.network_suffix))


def scope_conversions(
    events: DataFrame, settings: ReportSettings, bounds: PeriodBounds | None = None
) -> ScopedRows:
    """Scope the period's conversions by region and attribution model. ``bounds`` overrides ``settings.period``."""
    return _split_into_variants(
        filter_period_conversions(events, settings, bounds), settings, bounds
    )


def _split_into_variants(
    conversions: DataFrame, settings: ReportSettings, bounds: PeriodBounds | None = None
) -> ScopedRows:
    return (
        ScopedRows.whole(with_credited_partner(conversions, settings))
        .split("region", region_predicates(settings))
        .split("model", attribution_model_predicates(settings, bounds))
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events within each platform, keeping the earliest ``ingest_seq``.

    The per-device tables skip this wide shuffle because a later duplicate can never be a device's first row.
    """
    deduplicated = get_first_arrivals(
        events, ["os", *SOURCE_COLUMNS], spread_by=[*DEVICE_EVENT_KEYS, "event_time"]
    )
    return deduplicated.select("ingest_seq", "os", *SOURCE_COLUMNS)


def collect_by_region(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the period's deduplicated conversion events, once per matching region."""
    deduplicated = deduplicate_events(filter_period_conversions(events, settings))
    return (
        ScopedRows.whole(deduplicated)
        .split("region", region_predicates(settings))
        .labelled()
    )


def attribute(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the period's deduplicated conversion events with their partner, once per matching variant."""
    deduplicated = deduplicate_events(filter_period_conversions(events, settings))
    return (
        _split_into_variants(deduplicated, settings)
        .labelled()
        .select(
            *PLATFORM_KEYS,
            "ingest_seq",
            "device_id",
            "event_name",
            "install_time",
            "event_time",
            "partner",
            "media_source",
            "country_code",
        )
    )


def first_conversions(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the first conversion per device and event name, with the group's row count as ``candidates``.

    Variant filters apply before deduplication, so two variants can attribute a device to different partners.
    """
    columns = ("ingest_seq", "install_time", "event_time", "partner", "media_source")
    first_rows = scope_conversions(events, settings).first(DEVICE_EVENT_KEYS, columns)
    return first_rows.select(*SLICE_KEYS, "device_id", *columns, "candidates")


def collect_conversion_events(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a month's deduplicated conversion events for the home country and for all countries."""
    return collect_by_region(read_events(spark, data_dir), settings)


def attribute_conversions(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a month's conversions for each attribution model and region, with missing partners filled in."""
    return attribute(read_events(spark, data_dir), settings)


def first_conversion_per_device(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the conversion that determines each device's partner in each report variant."""
    return first_conversions(read_events(spark, data_dir), settings)
