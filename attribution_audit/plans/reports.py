"""Jobs that each publish one report table and read it back from storage.

If ``output`` is omitted, the job writes to a new temporary directory on the session's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from attribution_audit.plans import outputs
from attribution_audit.plans.devices import partner_segments
from attribution_audit.plans.partners import pivot_headers, to_chart_series, to_pivot
from attribution_audit.plans.stages import (
    distinct_partners,
    join_fraud,
    partner_summary,
)
from attribution_audit.schemas import SLICE_KEYS, VARIANT_KEYS
from attribution_audit.settings import (
    DEFAULT_SETTINGS,
    DELIVERY_PART_BYTES,
    ReportSettings,
)
from attribution_audit.sinks.parts import read_parts, write_parts
from attribution_audit.sinks.spreads import limit_scan_size
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import StagingArea, new_temp_folder


def user_events_report(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish every variant's unique converting devices with their fraud verdicts."""
    devices = join_fraud(spark, data_dir, settings)
    return outputs.USER_EVENTS.write(
        devices, output or new_temp_folder(spark, "report")
    ).read()


def partner_list_report(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the active partners for each variant and platform."""
    partners = distinct_partners(spark, data_dir, settings)
    return outputs.PARTNER_LIST.write(
        partners, output or new_temp_folder(spark, "report")
    ).read()


def partner_segments_report(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the All, Fraud, OrganicFraud and Clean device lists, partitioned by partner."""
    output = output or new_temp_folder(spark, "report")
    outputs.SEGMENTS.write(
        partner_segments(join_fraud(spark, data_dir, settings)), output
    )
    return outputs.SEGMENTS.read(spark, output)


def partner_summary_report(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish partners ranked by unique device count, with fraud counts and rates."""
    summary = partner_summary(spark, data_dir, settings)
    return outputs.SUMMARY.write(
        summary, output or new_temp_folder(spark, "report")
    ).read()


def partner_chart_series(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the count (bar) and rate (line) series for each fraud chart, ordered by partner rank."""
    series = to_chart_series(partner_summary(spark, data_dir, settings))
    return outputs.CHARTS.write(
        series, output or new_temp_folder(spark, "report")
    ).read()


def partner_pivot_report(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish each platform's partner pivot, stored with display headers such as ``FTD1 Clean``."""
    pivot = to_pivot(partner_summary(spark, data_dir, settings), settings.conversions)
    renamed = pivot.withColumnsRenamed(pivot_headers(settings.conversions))
    return (
        outputs.PIVOT.write(renamed, output or new_temp_folder(spark, "report"))
        .read()
        .toDF(*pivot.columns)
    )


def report_delivery_parts(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
    max_bytes: int = DELIVERY_PART_BYTES,
) -> DataFrame:
    """Publish each variant's device table as size-limited CSV parts and return each row's part number and size."""
    path = f"{output or new_temp_folder(spark, 'report')}/delivery"
    with StagingArea(spark) as staging:
        staging_table = StoredTable(spark, staging.new_table(), VARIANT_KEYS)
        staging_table.replace(join_fraud(spark, data_dir, settings))
        devices = staging_table.read()
        with limit_scan_size(devices):
            write_parts(
                {outputs.USER_EVENTS.name: devices}, VARIANT_KEYS, path, max_bytes
            )
    delivered = read_parts(spark, path, outputs.USER_EVENTS.name)
    return delivered.select(
        *SLICE_KEYS,
        "device_id",
        "partner",
        "campaign",
        "fraud_reason",
        "part_no",
        "part_bytes",
    )
