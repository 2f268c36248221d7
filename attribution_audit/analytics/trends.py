"""Partner trends: month-over-month changes, daily fraud counts and top fraud sites to date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import credited_partner, all_not_null
from attribution_audit.functions.measures import exact_product, min_if, sum_if
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.backfill import get_requested_months, summarize_months
from attribution_audit.plans.history import judged_conversions
from attribution_audit.schemas import SLICE_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, Period, ReportSettings
from attribution_audit.sources.tables import read_events, read_fraud, read_runs

# A day is a spike if it meets the minimum fraud count and its fraud share exceeds the trailing baseline by this factor.
SPIKE_MIN_FRAUD = 5
SPIKE_FACTOR = 2
BASELINE_DAYS = 28

TOP_SITES = 10


def compare_months(
    events: DataFrame,
    fraud: DataFrame,
    months: Sequence[Period],
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each partner's device count, fraud count and rank with the previous month, if both are in ``months``."""
    comparable_months = [
        month.start for month in months if Period.month_before(month.start) in months
    ]
    active_partners = summarize_months(events, fraud, months, settings).filter(
        F.col("total") > 0
    )

    # Emit each row twice: once for its own month and once as the baseline for the next month.
    exploded = active_partners.withColumn("months_ahead", F.explode(F.lit([0, 1])))
    is_current = F.col("months_ahead") == 0
    is_previous = F.col("months_ahead") == 1
    return (
        exploded.withColumn(
            "period_start", F.add_months("period_start", "months_ahead")
        )
        .filter(F.col("period_start").isin(comparable_months))
        .groupBy("period_start", *SLICE_KEYS, "partner")
        .agg(
            sum_if(is_current, "total").alias("total"),
            sum_if(is_current, "fraud").alias("fraud"),
            sum_if(is_previous, "total").alias("previous_total"),
            sum_if(is_previous, "fraud").alias("previous_fraud"),
            F.when(F.bool_and(is_current), "new")
            .when(F.bool_and(is_previous), "gone")
            .otherwise("kept")
            .alias("status"),
            (min_if(is_previous, "position") - min_if(is_current, "position")).alias(
                "places_gained"
            ),
        )
    )


def track_daily_fraud(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Count each partner's daily conversions and fraud, add rolling 7-day and baseline sums, and flag spikes."""
    daily_counts = (
        judged_conversions(
            events,
            fraud,
            [credited_partner(), F.to_date("event_time").alias("event_day")],
        )
        .filter(all_not_null("partner", "event_day"))
        .groupBy("os", "partner", "event_day")
        .agg(F.count("*").alias("total"), F.count_if("is_fraud").alias("fraud"))
    )
    partner_window = Window.partitionBy("os", "partner").orderBy(
        F.unix_date("event_day")
    )

    def build_rolling_sums(
        suffix: str, start_offset: int, end_offset: int
    ) -> dict[str, Column]:
        frame = partner_window.rangeBetween(start_offset, end_offset)
        return {
            f"{metric}_{suffix}": F.coalesce(F.sum(metric).over(frame), F.lit(0))
            for metric in ("total", "fraud")
        }

    exceeds_threshold = (
        exact_product("fraud", "total_base")
        > exact_product("fraud_base", "total") * SPIKE_FACTOR
    )
    rolling_counts = daily_counts.withColumns(
        {
            **build_rolling_sums("7d", -6, 0),
            **build_rolling_sums("base", -BASELINE_DAYS, -1),
        }
    )
    return rolling_counts.withColumn(
        "spike", (F.col("fraud") >= SPIKE_MIN_FRAUD) & exceeds_threshold
    )


def rank_fraud_sites(
    events: DataFrame, fraud: DataFrame, top_n: int = TOP_SITES
) -> DataFrame:
    """Return each partner's ``top_n`` sites by fraud count, with their cumulative share of the partner's fraud."""
    partner_keys = ("os", "partner")
    site_counts = (
        judged_conversions(events, fraud, [credited_partner(), "site_id"])
        .filter(all_not_null("partner", "site_id"))
        .groupBy(*partner_keys, "site_id")
        .agg(F.count("*").alias("total"), F.count_if("is_fraud").alias("fraud"))
        .filter(F.col("fraud") > 0)
    )
    rank_window = Window.partitionBy(*partner_keys).orderBy(
        F.desc("fraud"), "total", "site_id"
    )
    # Filter on the uncast row number so that each task keeps only its local top N before the shuffle.
    top_sites = site_counts.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    partner_totals = site_counts.groupBy(*partner_keys).agg(
        F.sum("fraud").alias("all_fraud")
    )
    return lookup_join(
        top_sites.withColumn("fraud_so_far", F.sum("fraud").over(rank_window)),
        partner_totals,
        partner_keys,
    ).select(
        *site_counts.columns,
        F.col("position").cast("bigint"),
        (F.col("fraud_so_far") / F.col("all_fraud")).alias("cumulative_share"),
    )


def partner_month_over_month(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each reported month's partners with the previous month, including new and churned partners."""
    months = get_requested_months(read_runs(spark, data_dir))
    return compare_months(
        read_events(spark, data_dir), read_fraud(spark, data_dir), months, settings
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partner's daily fraud counts and flag spikes in its fraud share."""
    return track_daily_fraud(read_events(spark, data_dir), read_fraud(spark, data_dir))


def top_fraud_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partner's top ten publisher sites by fraud count."""
    return rank_fraud_sites(read_events(spark, data_dir), read_fraud(spark, data_dir))
