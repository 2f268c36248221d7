"""The monthly run: from event shards and raw fraud downloads to every table of every variant."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.loads.exports import set_aside
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.plans import outputs
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.devices import partner_segments, user_events
from attribution_audit.plans.outputs import ReportTable
from attribution_audit.plans.partners import (
    count_devices,
    list_partners,
    pivot_headers,
    rank_partners,
    to_chart_series,
    to_pivot,
)
from attribution_audit.plans.verdicts import (
    download_order,
    filter_period_downloads,
    scope_downloaded_records,
)
from attribution_audit.schemas import VARIANT_KEYS
from attribution_audit.settings import (
    CONVERSION_WINDOW_DAYS,
    DEFAULT_AS_OF,
    DELIVERY_PART_BYTES,
    HOME_COUNTRY,
    Period,
    ReportSettings,
)
from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.parts import read_parts, write_parts
from attribution_audit.sinks.spreads import files_by_partner, in_place, limit_scan_size
from attribution_audit.sinks.workspace import StagingArea, new_temp_folder
from attribution_audit.sources.downloads import parse_downloads
from attribution_audit.sources.tables import Renames, read_downloads, read_events

# Segments are derived from the stored device table, so both tables share a single shuffle by partner.
MONTHLY_LAYOUTS = {
    outputs.USER_EVENTS: replace(
        outputs.USER_EVENTS, spread=files_by_partner, order=(ARRIVAL_COLUMN,)
    ),
    outputs.SEGMENTS: replace(outputs.SEGMENTS, spread=in_place),
}


def period_folder(output: str, period: Period) -> str:
    """Return the output directory for a period's tables."""
    return f"{output}/{period.start}_{period.end}"


def read_published(
    spark: SparkSession, output: str, period: Period, table: ReportTable
) -> DataFrame:
    """Read a monthly table written by :func:`publish_month`."""
    return table.read(spark, period_folder(output, period))


def publish_month(
    events: DataFrame,
    downloads: DataFrame,
    settings: ReportSettings,
    output: str,
    deliver: Collection[ReportTable] = outputs.TABLES.values(),
    max_part_bytes: int = DELIVERY_PART_BYTES,
    renames: Renames = None,
) -> DataFrame:
    """Write all report tables to the period's directory under ``output`` and return the stored summary.

    Alongside the six tables, ``delivery`` contains the tables in ``deliver`` as size-limited CSV parts,
    and ``unusable_downloads`` lists the files whose fraud records are missing from the report, with
    the reason for each. Raw download text is not stored there.

    Devices are reconciled once, and downstream tables are derived from the stored result. Each table
    is fully overwritten, so reruns are idempotent and complete an interrupted run.
    """
    if settings.fraud_row_cap is not None:
        raise ValueError(
            "downloads are taken as the tracker cut them and cannot be capped again"
        )
    spark = events.sparkSession
    period = settings.period
    period_dir = period_folder(output, period)
    conversions = scope_conversions(events, settings)

    with StagingArea(spark) as staging:
        stage_downloads = partial(
            parse_downloads(
                filter_period_downloads(downloads, period), renames=renames
            ).saved,
            staging,
        )
        parsed, _ = run_concurrently(
            spark,
            [
                stage_downloads,
                *_build_write_actions(
                    {outputs.PARTNER_LIST: list_partners(conversions)}, period_dir
                ),
            ],
        )
        devices = user_events(
            conversions,
            scope_downloaded_records(parsed.records(), settings),
            download_order(),
        )
        write_unusable = partial(
            set_aside, parsed.unusable().drop("csv_text"), period_dir
        )
        run_concurrently(
            spark,
            [
                *_build_write_actions({outputs.USER_EVENTS: devices}, period_dir),
                write_unusable,
            ],
        )

        stored = {
            table: table.read(spark, period_dir)
            for table in (outputs.USER_EVENTS, outputs.PARTNER_LIST)
        }
        devices, partners = stored.values()
        summary = staging.save(
            rank_partners(count_devices(devices, partners, settings.conversions))
        )
        pivot = to_pivot(summary, settings.conversions)
        derived = {
            outputs.SEGMENTS: partner_segments(devices),
            outputs.SUMMARY: summary,
            outputs.CHARTS: to_chart_series(summary),
            outputs.PIVOT: pivot.withColumnsRenamed(
                pivot_headers(settings.conversions)
            ),
        }
        write_actions = _build_write_actions(derived, period_dir)
        if delivery_tables := {
            table.name: df
            for table, df in {**stored, **derived}.items()
            if table in deliver
        }:
            write_actions.insert(
                0,
                partial(
                    write_parts,
                    delivery_tables,
                    VARIANT_KEYS,
                    f"{period_dir}/delivery",
                    max_part_bytes,
                ),
            )
        with limit_scan_size(devices):
            run_concurrently(spark, write_actions)

    period_columns = F.lit(period.start).alias("period_start"), F.lit(period.end).alias(
        "period_end"
    )
    return outputs.SUMMARY.read(spark, period_dir).select(*period_columns, "*")


def _build_write_actions(
    tables: Mapping[ReportTable, DataFrame], period_dir: str
) -> list[Callable[[], object]]:
    return [
        partial(MONTHLY_LAYOUTS.get(table, table).per_variant().write, df, period_dir)
        for table, df in tables.items()
    ]


def build_delivery_inventory(
    spark: SparkSession, output: str, period: Period
) -> DataFrame:
    """Read a month's delivered CSV parts and return row, partner and part statistics per variant and table."""
    tables = (
        read_parts(spark, f"{period_folder(output, period)}/delivery", name).select(
            *VARIANT_KEYS,
            F.lit(name).alias("table_name"),
            "partner",
            "part_no",
            "part_bytes",
        )
        for name in outputs.TABLES
    )
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy(*VARIANT_KEYS, "table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count("partner").alias("partner_rows"),
            F.count_distinct("partner").alias("partners"),
            F.max("part_no").alias("parts"),
            F.max("part_bytes").alias("largest_part_bytes"),
        )
    )


def monthly_fraud_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    window_days: int = CONVERSION_WINDOW_DAYS,
    max_bytes: int = DELIVERY_PART_BYTES,
    renames: Renames = None,
) -> DataFrame:
    """Publish the full report for the month before ``as_of``, using fraud records from the raw downloads."""
    settings = ReportSettings(Period.month_before(as_of), country, window_days)
    events = read_events(spark, data_dir)
    downloads = read_downloads(spark, data_dir)
    output = output or new_temp_folder(spark, "monthly")
    return publish_month(
        events, downloads, settings, output, max_part_bytes=max_bytes, renames=renames
    )


def monthly_report_delivery(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    window_days: int = CONVERSION_WINDOW_DAYS,
    max_bytes: int = DELIVERY_PART_BYTES,
    renames: Renames = None,
) -> DataFrame:
    """Publish the monthly report and return an inventory of its CSV parts for recipients."""
    output = output or new_temp_folder(spark, "monthly")
    monthly_fraud_report(
        spark, data_dir, as_of, output, country, window_days, max_bytes, renames
    )
    return build_delivery_inventory(spark, output, Period.month_before(as_of))
