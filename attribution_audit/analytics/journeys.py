"""Post-install device behavior: conversion funnels, cohorts and time to first deposit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    has_event_name,
)
from attribution_audit.functions.measures import min_if
from attribution_audit.functions.times import (
    DAY,
    HOUR,
    days,
    start_of_day,
    seconds_between,
)
from attribution_audit.operators.firsts import earliest, keep_first
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.history import with_fraud_flag
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.settings import (
    CONVERSION_WINDOW_DAYS,
    CONVERSIONS,
    DEFAULT_OBSERVED_UNTIL,
    FIRST_DEPOSIT,
    REGISTRATION,
    SECOND_DEPOSIT,
)
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import read_events, read_fraud

COHORT_AGES_DAYS = (1, 7, 30)


def advance_funnel_step(
    devices: DataFrame, events: DataFrame, event_name: str
) -> DataFrame:
    """Return the ``devices`` that have an ``event_name`` event in ``[reached_at, deadline)``.

    ``reached_at`` is updated to the time of the earliest such event, so calls can be chained into a funnel.
    """
    step_events = events.filter(has_event_name(event_name)).select(
        *DEVICE_KEYS, "event_time"
    )
    in_window = (F.col("event_time") >= F.col("reached_at")) & (
        F.col("event_time") < F.col("deadline")
    )
    return (
        lookup_join(step_events, devices, DEVICE_KEYS)
        .filter(in_window)
        .groupBy(*devices.drop("reached_at").columns)
        .agg(F.min("event_time").alias("reached_at"))
    )


def build_conversion_funnel(
    events: DataFrame, fraud: DataFrame, window_days: int = CONVERSION_WINDOW_DAYS
) -> DataFrame:
    """Count devices reaching registration, first deposit and second deposit in order, per partner and fraud flag."""
    registrations = events.filter(
        has_event_name(REGISTRATION) & all_not_null("device_id", "event_time")
    )
    first_registrations = keep_first(
        registrations,
        DEVICE_KEYS,
        [credited_partner(), F.col("event_time").alias("registered_at")],
        order=earliest("event_time"),
    )
    registered = materialize(
        with_fraud_flag(first_registrations, fraud), "registered"
    ).withColumns(
        {
            "deadline": F.col("registered_at") + days(window_days),
            "reached_at": F.col("registered_at"),
        }
    )
    first_deposits = materialize(
        advance_funnel_step(registered, events, FIRST_DEPOSIT), "deposited"
    )
    second_deposits = advance_funnel_step(first_deposits, events, SECOND_DEPOSIT)

    steps = (
        registered.withColumn("event_name", F.lit(REGISTRATION))
        .unionByName(first_deposits.withColumn("event_name", F.lit(FIRST_DEPOSIT)))
        .unionByName(second_deposits.withColumn("event_name", F.lit(SECOND_DEPOSIT)))
    )
    seconds_to_deposit = F.when(
        has_event_name(FIRST_DEPOSIT), seconds_between("registered_at", "reached_at")
    )
    return steps.groupBy("os", "partner", "flagged").agg(
        F.count_if(has_event_name(REGISTRATION)).alias("registered"),
        F.count_if(has_event_name(FIRST_DEPOSIT)).alias("reached_ftd1"),
        F.count_if(has_event_name(SECOND_DEPOSIT)).alias("reached_std1"),
        (F.avg(seconds_to_deposit) / HOUR).alias("mean_hours_to_ftd1"),
    )


def compute_cohort_conversions(events: DataFrame) -> DataFrame:
    """Count devices that converted within each cohort age and overall, per partner, install week and event."""
    first_conversions = (
        F.struct(
            F.lit(name).alias("event_name"),
            min_if(has_event_name(name), "event_time").alias("converted_at"),
        )
        for name in CONVERSIONS
    )
    devices = keep_first(
        events.filter(all_not_null("device_id", "install_time")),
        DEVICE_KEYS,
        [credited_partner(), "install_time"],
        F.array(*first_conversions).alias("conversions"),
        order=earliest("install_time"),
    )

    def count_within(age_days: int) -> Column:
        return F.count_if(
            F.col("converted_at") < F.col("install_time") + days(age_days)
        ).alias(f"within_{age_days}d")

    return (
        devices.withColumn("cohort_week", F.trunc(F.to_date("install_time"), "week"))
        .select("*", F.inline("conversions"))
        .groupBy("os", "partner", "cohort_week", "event_name")
        .agg(
            F.count("*").alias("devices"),
            *map(count_within, COHORT_AGES_DAYS),
            F.count("converted_at").alias("ever"),
        )
    )


def estimate_deposit_survival(
    events: DataFrame, observed_until: date = DEFAULT_OBSERVED_UNTIL
) -> DataFrame:
    """Estimate each network's Kaplan-Meier survival curve for days from install to first deposit.

    A device without a deposit is right-censored when observation ends. It stays in the risk set only
    while observed, so recent installs do not bias a network's time to deposit upward.
    """
    cutoff = start_of_day(observed_until)
    devices = keep_first(
        events.filter(all_not_null("device_id") & (F.col("install_time") < cutoff)),
        DEVICE_KEYS,
        ["media_source", "install_time"],
        min_if(
            has_event_name(FIRST_DEPOSIT) & (F.col("event_time") < cutoff), "event_time"
        ).alias("deposited_at"),
        order=earliest("install_time"),
    ).withColumn("left_at", F.coalesce("deposited_at", cutoff))
    day_no = F.greatest(
        F.floor(seconds_between("install_time", "left_at") / DAY), F.lit(0)
    ).alias("day_no")
    daily_outcomes = devices.groupBy("os", "media_source", day_no).agg(
        F.count("deposited_at").alias("converted"),
        F.count_if(F.col("deposited_at").isNull()).alias("censored"),
    )

    network_window = Window.partitionBy("os", "media_source")
    at_risk = F.sum(F.col("converted") + F.col("censored")).over(
        network_window.orderBy(F.desc("day_no"))
    )
    survival = F.product(1 - F.col("converted") / F.col("at_risk")).over(
        network_window.orderBy("day_no")
    )
    risk_table = daily_outcomes.select(
        "os",
        "media_source",
        "day_no",
        at_risk.alias("at_risk"),
        "converted",
        "censored",
    )
    return risk_table.withColumn("survival", survival)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the funnel from registration to second deposit for flagged and unflagged devices."""
    return build_conversion_funnel(
        read_events(spark, data_dir), read_fraud(spark, data_dir)
    )


def install_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each partner's weekly install cohorts convert as they age."""
    return compute_cohort_conversions(read_events(spark, data_dir))


def time_to_deposit_survival(
    spark: SparkSession, data_dir: str, observed_until: date = DEFAULT_OBSERVED_UNTIL
) -> DataFrame:
    """Estimate how long each network's devices take to make a first deposit."""
    return estimate_deposit_survival(read_events(spark, data_dir), observed_until)
