"""Build the per-partner report tables: partner list, ranked summary, chart series and pivot."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null
from attribution_audit.functions.measures import fraud_counts, percent_of_total
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import ScopedRows
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.devices import OUTCOME_COLUMNS
from attribution_audit.plans.verdicts import scope_verdicts
from attribution_audit.schemas import PLATFORM_KEYS, SLICE_KEYS
from attribution_audit.settings import ReportSettings

COUNT_COLUMNS = ("fraud", "organic_fraud", "clean", "total")
RATE_NUMERATOR_COLUMNS = ("fraud", "organic_fraud")

# Summary metrics and their display headers in the published pivot.
METRIC_HEADERS = {
    "fraud": "Fraud",
    "organic_fraud": "Organic Fraud",
    "clean": "Clean",
    "total": "Total",
    "fraud_pct": "Fraud %",
    "organic_fraud_pct": "Organic Fraud %",
}

# Chart series (two bars and a line) and the metric each one plots.
CHART_SERIES = {"Fraud": "fraud", "Non-Fraud": "clean", "Fraud %": "fraud_pct"}

TOTAL_ROW_LABEL = "Total"


def list_partners(conversions: ScopedRows, by: Sequence[str] = ()) -> DataFrame:
    """Return partners with any conversion per variant and platform, including those with no attributed devices."""
    return conversions.distinct([*by, "os", "partner"]).filter(all_not_null("partner"))


def explode_event_names(partners: DataFrame, event_names: Iterable[str]) -> DataFrame:
    return partners.withColumn("event_name", F.explode(F.lit(list(event_names))))


def count_devices(
    devices: DataFrame,
    partners: DataFrame,
    event_names: Iterable[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count fraud, organic fraud, clean and total devices per listed partner and event, defaulting to zero."""
    keys = [*by, *SLICE_KEYS, "partner"]
    attributed = devices.filter(all_not_null("partner")).select(
        *keys, *OUTCOME_COLUMNS, F.lit(True).alias("is_device")
    )
    combined = attributed.unionByName(
        explode_event_names(partners, event_names), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(*fraud_counts(F.col("is_device")))


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.select("*", *map(percent_of_total, RATE_NUMERATOR_COLUMNS))


def rank_partners(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add fraud rates and each partner's ``position`` in its slice, ordered by device count descending, then name."""
    rank_window = Window.partitionBy(*by, *SLICE_KEYS).orderBy(
        F.desc("total"), "partner"
    )
    return with_rates(counts).withColumn(
        "position", F.row_number().over(rank_window).cast("bigint")
    )


def count_period_devices(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute :func:`count_devices` for a period from the events and the landed fraud feed."""
    conversions = scope_conversions(events, settings)
    devices = reconcile(
        conversions, scope_verdicts(fraud, settings), ["partner"], OUTCOME_COLUMNS
    )
    return count_devices(devices, list_partners(conversions), settings.conversions)


def summarize(
    events: DataFrame, fraud: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return unique device counts, fraud counts, rates and rank per variant, platform, event and partner."""
    return rank_partners(count_period_devices(events, fraud, settings))


def to_chart_series(summary: DataFrame) -> DataFrame:
    """Unpivot the summary to long format, with one ``value`` per partner and ``series``."""
    value_columns = [
        F.col(metric).cast("double").alias(series)
        for series, metric in CHART_SERIES.items()
    ]
    return summary.unpivot(
        [*SLICE_KEYS, "partner", "position"], value_columns, "series", "value"
    )


def pivot_headers(event_labels: Mapping[str, str]) -> dict[str, str]:
    """Map the pivot's metric columns to display headers, e.g. ``reg_fraud_pct`` to ``REG Fraud %``."""
    return {
        f"{label.lower()}_{metric}": f"{label} {header}"
        for label in event_labels.values()
        for metric, header in METRIC_HEADERS.items()
    }


def to_pivot(
    summary: DataFrame,
    event_labels: Mapping[str, str],
    recompute_total_rates: bool = False,
) -> DataFrame:
    """Pivot each event's metrics into columns, with one row per platform and partner plus a total row.

    By default the total row sums every column, including percentages, to match the existing report.
    Set ``recompute_total_rates`` to derive its rates from the total counts instead. ``is_total``
    distinguishes the total row from a partner named Total.
    """

    def sum_metric(event_name: str, metric: str) -> Column:
        value = F.when(F.col("event_name") == event_name, F.col(metric))
        # Rates have two decimal places. Sum them as decimals so the result is independent of row order.
        return (
            F.sum(value)
            if metric in COUNT_COLUMNS
            else F.sum(value.cast("decimal(18,2)")).cast("double")
        )

    metric_columns = [
        sum_metric(event_name, metric).alias(f"{label.lower()}_{metric}")
        for event_name, label in event_labels.items()
        for metric in METRIC_HEADERS
    ]
    keys = [*PLATFORM_KEYS, "partner"]
    pivot = (
        summary.groupingSets([keys, list(PLATFORM_KEYS)], *keys)
        .agg((F.grouping("partner") == 1).alias("is_total"), *metric_columns)
        .withColumn(
            "partner",
            F.when(F.col("is_total"), TOTAL_ROW_LABEL).otherwise(F.col("partner")),
        )
    )
    if not recompute_total_rates:
        return pivot
    return pivot.withColumns(
        {
            f"{prefix}_{numerator}_pct": percent_of_total(
                f"{prefix}_{numerator}", f"{prefix}_total"
            )
            for prefix in map(str.lower, event_labels.values())
            for numerator in RATE_NUMERATOR_COLUMNS
        }
    )
