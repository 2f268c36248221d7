"""Select the fraud verdicts in scope for each report region."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_conversion
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.running import arrival_block, running_total
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.schemas import DEVICE_EVENT_KEYS
from attribution_audit.settings import (
    ALL_COUNTRIES,
    DEFAULT_SETTINGS,
    EXPORT_ROW_LIMIT,
    Period,
    ReportSettings,
)
from attribution_audit.sources.downloads import (
    parse_download_records,
    parse_record_times,
)
from attribution_audit.sources.tables import Renames, read_fraud

# Verdict columns included in reports, in addition to the device and event keys.
VERDICT_DETAIL_COLUMNS = (
    "attributed_touch_time",
    "install_time",
    "fraud_reason",
    "detection_date",
    "rejected_reason_value",
)


def in_country(country: str) -> Column:
    """Return a case-insensitive predicate on the country code, since the tracker's casing is inconsistent.

    Enumerating the case variants allows predicate pushdown, which normalizing the column's case would prevent.
    """
    case_variants = product(*((letter.upper(), letter.lower()) for letter in country))
    return F.col("country_code").isin(*map("".join, case_variants))


def scope_period_verdicts(
    fraud: DataFrame, settings: ReportSettings, bounds: PeriodBounds | None = None
) -> ScopedRows:
    """Return all verdicts on the period's conversions, scoped by region."""
    bounds = bounds or PeriodBounds.of(settings.period)
    regions = {
        ALL_COUNTRIES: F.lit(True),
        settings.country: in_country(settings.country),
    }
    verdicts = fraud.filter(
        is_conversion(settings.conversions) & bounds.hold("event_time")
    )
    return ScopedRows.whole(verdicts).split("region", regions)


def number_export_rows(
    verdicts: ScopedRows, cap: int | None, by: Sequence[str] = ()
) -> DataFrame:
    """Number verdicts in arrival order and keep the first ``cap`` per region and platform.

    Adds the row number as ``position`` and the group's row count before truncation as ``available``.
    """
    numbered = running_total(
        verdicts.labelled(),
        [*by, "region", "os"],
        arrival_block(),
        [ARRIVAL_COLUMN],
        up_to=cap,
    )
    return numbered.withColumnsRenamed(
        {"running": "position", "group_total": "available"}
    )


def scope_by_export_region(exported: DataFrame, settings: ReportSettings) -> ScopedRows:
    """Scope each exported row to the single region named in its ``region`` column."""
    regions = {
        region: F.col("exported_for") == region
        for region in (ALL_COUNTRIES, settings.country)
    }
    return ScopedRows.whole(exported.withColumnRenamed("region", "exported_for")).split(
        "region", regions
    )


def scope_verdicts(
    fraud: DataFrame,
    settings: ReportSettings,
    bounds: PeriodBounds | None = None,
    by: Sequence[str] = (),
) -> ScopedRows:
    """Return the period's verdicts by region, applying ``fraud_row_cap`` per ``by`` group if it is set."""
    verdicts = scope_period_verdicts(fraud, settings, bounds)
    if settings.fraud_row_cap is None:
        return verdicts
    return scope_by_export_region(
        number_export_rows(verdicts, settings.fraud_row_cap, by), settings
    )


def filter_period_downloads(downloads: DataFrame, period: Period) -> DataFrame:
    """Return downloads whose requested date range exactly matches ``period``."""
    return downloads.filter(
        (F.col("period_start") == period.start) & (F.col("period_end") == period.end)
    )


def scope_downloaded_verdicts(
    downloads: DataFrame, settings: ReportSettings, renames: Renames = None
) -> ScopedRows:
    """Parse the period's downloads and apply :func:`scope_downloaded_records`."""
    records = parse_download_records(
        filter_period_downloads(downloads, settings.period), renames=renames
    )
    return scope_downloaded_records(records, settings)


def scope_downloaded_records(
    records: DataFrame, settings: ReportSettings
) -> ScopedRows:
    """Parse timestamps and scope each downloaded conversion record to its file's export region.

    The tracker has already applied the date and country filters, so they are not reapplied.
    """
    records = parse_record_times(records)
    regions = {
        region: F.col("export_region") == region.lower()
        for region in (ALL_COUNTRIES, settings.country)
    }
    return ScopedRows.whole(records.filter(is_conversion(settings.conversions))).split(
        "region", regions
    )


def download_order() -> Column:
    """Return the arrival-order sort key for downloaded records: file ID, then record number."""
    return F.struct("file_id", "record_no")


def get_first_verdicts(fraud: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the first verdict to arrive for each device and event, even if it has no fraud reason."""
    columns = (ARRIVAL_COLUMN, *VERDICT_DETAIL_COLUMNS)
    first_verdicts = scope_verdicts(fraud, settings).first(DEVICE_EVENT_KEYS, columns)
    return first_verdicts.select("region", "os", "event_name", "device_id", *columns)


def build_capped_export(
    fraud: DataFrame, settings: ReportSettings, cap: int | None = EXPORT_ROW_LIMIT
) -> DataFrame:
    """Simulate a row-limited export of the period's verdicts and flag whether it was ``truncated``."""
    truncated = F.lit(False) if cap is None else F.col("available") > cap
    return number_export_rows(scope_period_verdicts(fraud, settings), cap).select(
        "region",
        "os",
        ARRIVAL_COLUMN,
        "device_id",
        "event_name",
        "fraud_reason",
        "position",
        "available",
        truncated.alias("truncated"),
    )


def first_fraud_per_device(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the month's first fraud verdict for each device and conversion event, by region."""
    return get_first_verdicts(read_fraud(spark, data_dir), settings)


def cap_fraud_rows(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    cap: int | None = EXPORT_ROW_LIMIT,
) -> DataFrame:
    """Apply the export row limit to the month's fraud feed to show where it is truncated."""
    return build_capped_export(read_fraud(spark, data_dir), settings, cap)
