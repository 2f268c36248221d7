"""Forecast each partner's daily conversions for the week after a period closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    is_conversion,
)
from attribution_audit.functions.measures import sum_if
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.functions.times import start_of_day
from attribution_audit.settings import DEFAULT_SETTINGS, Period
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import read_events

DAYS_PER_WEEK = 7

# Weekly exponential decay factors for a partner's share and for the overall volume.
SHARE_DECAY = 0.8
VOLUME_DECAY = 0.4


def forecast_next_week(events: DataFrame, period: Period) -> DataFrame:
    """Return forecast and actual conversions for the next seven days, per partner active in ``period``.

    A single partner's daily counts are too noisy to extrapolate, so the forecast is top-down: the
    recent weekly volume of all partners, times the day-of-week share, times the partner's share.
    It uses all history up to the end of the period, with older weeks down-weighted, and no later data.
    """
    period_days = (period.end - period.start).days + 1
    forecast_start = PeriodBounds.of(period).day_after
    is_before_forecast_end = F.col("event_time") < start_of_day(
        F.date_add(forecast_start, DAYS_PER_WEEK)
    )
    day = F.col("day")
    daily_counts = materialize(
        events.withColumn("partner", credited_partner())
        .filter(is_conversion() & is_before_forecast_end & all_not_null("partner"))
        .groupBy(
            "os",
            "partner",
            F.datediff(F.to_date("event_time"), forecast_start).alias("day"),
        )
        .count(),
        "daily-conversions",
    )

    # Weights decay with age, so timestamps from a clock reset to 1970 are negligible and cannot overflow.
    weeks_ago = F.when(day < 0, F.floor((-1 - day) / DAYS_PER_WEEK))
    weighted_count = F.col("count") * F.pow(SHARE_DECAY, weeks_ago)
    week_weight = F.pow(VOLUME_DECAY, weeks_ago)
    weighted_sum = F.sum(weighted_count)
    global_stats = daily_counts.agg(
        F.sum(F.col("count") * week_weight)
        * (1 - VOLUME_DECAY)
        / (1 - F.min(week_weight) * VOLUME_DECAY),
        weighted_sum,
        *(
            F.try_divide(
                F.sum(F.when(F.pmod(day, DAYS_PER_WEEK) == offset, weighted_count)),
                weighted_sum,
            )
            for offset in range(DAYS_PER_WEEK)
        ),
    ).first()
    weekly_volume, global_weighted_sum, *weekday_shares = (
        value or 0.0 for value in global_stats
    )

    partner_share = F.zeroifnull(F.try_divide(weighted_sum, F.lit(global_weighted_sum)))
    daily_forecasts = (
        F.struct(
            F.date_add(forecast_start, offset).alias("event_day"),
            sum_if(day == offset, "count").alias("actual"),
            sum_if(day == offset - DAYS_PER_WEEK, "count").alias("week_before"),
            (partner_share * weekly_volume * weekday_share).alias("forecast"),
        )
        for offset, weekday_share in enumerate(weekday_shares)
    )
    return (
        daily_counts.groupBy("os", "partner")
        .agg(
            F.bool_or(day.between(-period_days, -1)).alias("was_active"),
            F.array(*daily_forecasts).alias("week"),
        )
        .filter("was_active")
        .select("os", "partner", F.inline("week"))
    )


def partner_volume_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_SETTINGS.period
) -> DataFrame:
    """Forecast each partner's conversions for the coming week, as a baseline for pacing and alerts."""
    return forecast_next_week(read_events(spark, data_dir), period)
