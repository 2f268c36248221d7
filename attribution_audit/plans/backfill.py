"""Backfill partner summaries, computing multiple months per pass and writing one table per month."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.periods import PeriodBounds, month_start
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.devices import OUTCOME_COLUMNS
from attribution_audit.plans.monthly import period_folder
from attribution_audit.plans.partners import count_devices, list_partners, rank_partners
from attribution_audit.plans.verdicts import scope_verdicts
from attribution_audit.schemas import DEVICE_EVENT_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, Period, ReportSettings
from attribution_audit.sinks.concurrent import run_concurrently
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import StagingArea, new_temp_folder
from attribution_audit.sources.tables import read_events, read_fraud, read_runs

log = logging.getLogger(__name__)

# An interrupted run loses progress on at most this many months.
MONTHS_PER_PASS = 6

MONTH_COLUMN = "period_start"


def get_requested_months(runs: DataFrame) -> list[Period]:
    """Return the runs' reporting months, oldest first. Collects only one row per calendar month."""
    run_months = (
        runs.select(F.trunc("as_of", "month").alias("month")).distinct().collect()
    )
    return [
        Period.month_before(month) for month in sorted(row.month for row in run_months)
    ]


def scope_months(
    events: DataFrame,
    fraud: DataFrame,
    months: Sequence[Period],
    settings: ReportSettings,
) -> tuple[ScopedRows, ScopedRows]:
    """Return scoped conversions and verdicts for each calendar month in ``months``, ignoring ``settings.period``.

    An event can count only toward its event month or install month. Both are derived from the row
    itself, so the inputs need no more scans than for a single month.
    """
    month_bounds = PeriodBounds.month_of(F.col(MONTH_COLUMN))
    is_requested = F.col(MONTH_COLUMN).isin([month.start for month in months])
    if months:
        overall_bounds = PeriodBounds.of(
            Period(
                min(month.start for month in months), max(month.end for month in months)
            )
        )
        events = events.filter(overall_bounds.hold_shard())
        fraud = fraud.filter(overall_bounds.hold("event_time"))

    candidate_months = F.array_distinct(
        F.array(month_start("event_time"), month_start("install_time"))
    )
    events = events.withColumn(MONTH_COLUMN, F.explode(candidate_months)).filter(
        is_requested
    )
    fraud = fraud.withColumn(MONTH_COLUMN, month_start("event_time")).filter(
        is_requested
    )
    return scope_conversions(events, settings, month_bounds), scope_verdicts(
        fraud, settings, month_bounds, [MONTH_COLUMN]
    )


def summarize_months(
    events: DataFrame,
    fraud: DataFrame,
    months: Sequence[Period],
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the partner summary for each calendar month in ``months``, ignoring ``settings.period``."""
    keys = [MONTH_COLUMN]
    conversions, verdicts = scope_months(events, fraud, months, settings)
    devices = reconcile(
        conversions, verdicts, ["partner"], OUTCOME_COLUMNS, [*DEVICE_EVENT_KEYS, *keys]
    )
    summary = rank_partners(
        count_devices(
            devices, list_partners(conversions, keys), settings.conversions, keys
        ),
        keys,
    )
    return summary.select(
        *keys,
        F.last_day(MONTH_COLUMN).alias("period_end"),
        *summary.drop(*keys).columns
    )


def backfill(
    events: DataFrame,
    fraud: DataFrame,
    months: Sequence[Period],
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    rewrite: Collection[Period] = (),
    months_per_pass: int = MONTHS_PER_PASS,
) -> DataFrame:
    """Write a summary table for each month under ``output`` and return their union.

    Months already written with the same settings are skipped unless listed in ``rewrite``,
    so rerunning an interrupted backfill resumes with the remaining months.
    """
    spark = events.sparkSession
    if not months:
        return summarize_months(events, fraud, months, settings)
    tables = {
        month: StoredTable(spark, period_folder(output, month)) for month in months
    }
    rules = {
        name: value for name, value in asdict(settings).items() if name != "period"
    }
    pending = [
        month
        for month, table in tables.items()
        if month in rewrite or table.progress() != rules
    ]
    log.info("%d of %d months are to be made", len(pending), len(tables))

    for start in range(0, len(pending), months_per_pass):
        batch = pending[start : start + months_per_pass]
        with StagingArea(spark) as staging:
            summaries = staging.save(summarize_months(events, fraud, batch, settings))
            summary_by_month = {
                month: summaries.filter(F.col("period_start") == month.start)
                for month in batch
            }
            run_concurrently(
                spark,
                [
                    partial(tables[month].replace, summary_by_month[month], rules)
                    for month in batch
                ],
            )
    return reduce(DataFrame.unionByName, (table.read() for table in tables.values()))


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the partner summary for every month requested by a run, resuming if previously interrupted."""
    months = get_requested_months(read_runs(spark, data_dir))
    events = read_events(spark, data_dir)
    fraud = read_fraud(spark, data_dir)
    return backfill(
        events, fraud, months, output or new_temp_folder(spark, "backfill"), rules
    )
