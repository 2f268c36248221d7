"""Point-in-time backtest of publisher site blocklists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null
from attribution_audit.operators.firsts import keep_first
from attribution_audit.plans.history import judged_conversions
from attribution_audit.sources.tables import read_events, read_fraud

THRESHOLD_PERCENTS = (10, 25, 50)
MIN_KNOWN_FRAUD = 5


def backtest_site_blocklist(
    events: DataFrame,
    fraud: DataFrame,
    thresholds: Sequence[int] = THRESHOLD_PERCENTS,
    min_known_fraud: int = MIN_KNOWN_FRAUD,
) -> DataFrame:
    """Return the first day on which each site's known fraud percentage reached each threshold, if any.

    Fraud is known from the later of its detection date and event date. Blocking a site affects only
    subsequent installs, whose conversions are counted in ``fraud_avoided`` and ``clean_lost``.

    Conversions are unpivoted by event, detection and install date, then aggregated to one row per site
    and day regardless of traffic volume. Past and future counts are both derived from running sums.
    """
    conversions = judged_conversions(
        events, fraud, ["site_id", "install_time", "event_time"], ["detection_date"]
    )
    event_date = F.to_date("event_time")
    install_date = F.to_date("install_time")
    is_fraud = F.col("is_fraud")
    metric_dates = {
        "known_fraud": F.when(
            is_fraud & all_not_null("detection_date"),
            F.greatest(event_date, "detection_date"),
        ),
        "seen_rows": event_date,
        "fraud_avoided": F.when(is_fraud, install_date),
        "clean_lost": F.when(~is_fraud, install_date),
    }
    daily_counts = (
        conversions.filter(all_not_null("site_id", "event_time"))
        .unpivot(
            "site_id",
            [day.alias(metric) for metric, day in metric_dates.items()],
            "booking",
            "day",
        )
        .filter(all_not_null("day"))
        .groupBy("site_id", "day")
        .agg(
            *(
                F.count_if(F.col("booking") == metric).alias(metric)
                for metric in metric_dates
            )
        )
    )

    site_window = Window.partitionBy("site_id")
    cumulative = {
        metric: F.sum(metric).over(site_window.orderBy("day"))
        for metric in metric_dates
    }
    remaining = {
        metric: F.sum(metric).over(site_window) - cumulative[metric]
        for metric in ("fraud_avoided", "clean_lost")
    }
    threshold_breaches = (
        daily_counts.withColumns(cumulative | remaining)
        .filter(F.col("known_fraud") >= min_known_fraud)
        .withColumn(
            "threshold_pct", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter("100 * known_fraud >= threshold_pct * seen_rows")
    )
    output_columns = [F.col("day").alias("blocked_on"), *metric_dates]
    return keep_first(
        threshold_breaches, ["threshold_pct", "site_id"], output_columns, order="day"
    )


def site_blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud avoided and clean conversions lost by blocking sites at several fraud rate thresholds."""
    return backtest_site_blocklist(
        read_events(spark, data_dir), read_fraud(spark, data_dir)
    )
