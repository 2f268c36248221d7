"""Detect fraud types unknown to the tracker from behavioural anomalies in sites and campaigns.

Automated traffic shows recurring behaviours: night-time activity, events exactly on the minute, constant
delays or a single carrier. A source is anomalous when a behaviour is far more common among its devices than
elsewhere, yet the tracker does not flag those devices unusually often. If it does, the fraud type is
already known and is excluded.
"""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    all_not_null,
    is_placeholder_id,
    is_conversion,
    is_fast_registration,
    has_event_name,
)
from attribution_audit.functions.times import MINUTE, seconds_between
from attribution_audit.operators.firsts import keep_first
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.history import with_fraud_flag
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.settings import (
    FAST_INSTALL_SECONDS,
    FIRST_DEPOSIT,
    REGISTRATION,
    SLOW_INSTALL_SECONDS,
)
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import read_events, read_fraud

SOURCE_KINDS = ("site_id", "campaign_id")
SOURCE_KEY = ("source_kind", "source_id")

MIN_BEHAVIOUR_DEVICES = 5
MIN_LIFT = 1.5

# A source's behaviour counts as known fraud if its devices are flagged above this multiple of the baseline rate.
KNOWN_FLAG_FACTOR = 2

# Family-wise error rate: the probability that a run raises any alert on homogeneous traffic.
SIGNIFICANCE_LEVEL = 0.05


def _behaviour_flags() -> dict[str, Column]:
    """Return a boolean aggregate for each behaviour, to be evaluated per device and source."""
    install_delay = seconds_between("attributed_touch_time", "install_time")
    event_delay = seconds_between("install_time", "event_time")
    country = F.nullif(F.upper(F.trim("country_code")), F.lit(""))
    return {
        "instant_install": F.bool_or(install_delay < FAST_INSTALL_SECONDS),
        "stale_touch": F.bool_or(install_delay > SLOW_INSTALL_SECONDS),
        "instant_registration": F.bool_or(
            has_event_name(REGISTRATION) & is_fast_registration()
        ),
        "instant_deposit": F.bool_or(
            has_event_name(FIRST_DEPOSIT) & event_delay.between(0, 10 * MINUTE)
        ),
        "event_before_install": F.bool_or(event_delay < 0),
        "night_install": F.bool_or(F.hour("install_time") < 6),
        "events_on_the_minute": F.bool_and(F.second("event_time") == 0),
        "conversions_only": F.bool_and(is_conversion()),
        "several_countries": F.min(country) != F.max(country),
        "reinstalls": F.min("install_time") != F.max("install_time"),
        "no_carrier": F.count("carrier") == 0,
    }


def _categorical_features() -> dict[str, Column]:
    """Aggregates of the same rows, each value of which is a habit of its own, such as ``touch_delay=137``."""
    registration_delay = F.when(
        has_event_name(REGISTRATION), seconds_between("install_time", "event_time")
    )
    return {
        "touch_delay": F.floor(
            F.min(seconds_between("attributed_touch_time", "install_time"))
        ),
        "registration_delay": F.floor(F.min(registration_delay)),
        "carrier": F.min("carrier"),
    }


def count_behaviours(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Per source and behaviour, count all devices, those with the behaviour, and how many of each are flagged."""
    flag_structs = [
        F.struct(F.lit(name).alias("habit"), flag.alias("shown"))
        for name, flag in _behaviour_flags().items()
    ]
    categorical_structs = [
        F.struct(
            F.concat(F.lit(f"{name}="), value.cast("string")).alias("habit"),
            F.lit(True).alias("shown"),
        )
        for name, value in _categorical_features().items()
    ]
    devices = (
        events.filter(~is_placeholder_id("device_id"))
        .unpivot(events.drop(*SOURCE_KINDS).columns, list(SOURCE_KINDS), *SOURCE_KEY)
        .filter(~is_placeholder_id("source_id"))
        .groupBy(*DEVICE_KEYS, *SOURCE_KEY)
        .agg(F.array(*flag_structs, *categorical_structs).alias("habits"))
    )
    counts = materialize(
        with_fraud_flag(devices, fraud)
        .select(*SOURCE_KEY, "flagged", F.inline("habits"))
        .filter(all_not_null("habit"))
        .groupBy(*SOURCE_KEY, "habit")
        .agg(
            F.count("*").alias("devices"),
            F.count_if("flagged").alias("flagged"),
            F.count_if("shown").alias("habit_devices"),
            F.count_if(F.col("shown") & F.col("flagged")).alias("habit_flagged"),
        ),
        "source-habits",
    )
    return counts.drop("devices", "flagged").join(
        _get_source_sizes(counts), list(SOURCE_KEY)
    )


def _get_source_sizes(counts: DataFrame) -> DataFrame:
    """Return the total and flagged device counts for each source.

    Behaviour flags are evaluated for every device, so the rows of any one flag give the source totals.
    """
    return counts.filter(F.col("habit") == "reinstalls").select(
        *SOURCE_KEY, "devices", "flagged"
    )


def find_unexplained_behaviours(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Return each anomalous source with its most significant behaviour (``habit``) and an ``is_alert`` flag.

    ``surprise`` is the log-likelihood ratio of the source's ``share`` against the ``usual_share`` of
    all other sources. By the Chernoff bound, the probability of reaching a value of s by chance is at
    most exp(-s). Every anomaly is significant as a single test; an alert remains significant after
    Bonferroni correction for all the sources and behaviours tested.
    """
    counts = count_behaviours(events, fraud)
    behaviour_totals = counts.groupBy("source_kind", "habit").agg(
        F.sum("habit_devices").alias("all_habit_devices")
    )
    source_kind_totals = (
        _get_source_sizes(counts)
        .groupBy("source_kind")
        .agg(
            F.count("*").alias("sources"),
            F.sum("devices").alias("all_devices"),
            (F.sum("flagged") / F.sum("devices")).alias("usual_flagged_share"),
        )
    )
    share = F.col("share")
    baseline = F.col("usual_share")
    kl_divergence = share * F.log(share / baseline) + F.zeroifnull(
        (1 - share) * F.log((1 - share) / (1 - baseline))
    )
    # Correct for selection bias: any categorical value could have stood out, so its first device is not evidence.
    selection_correction = F.when(
        F.col("habit").contains("="), F.log(baseline)
    ).otherwise(0)
    num_tests = (
        F.col("sources")
        * (len(_behaviour_flags()) + len(_categorical_features()))
        * len(SOURCE_KINDS)
    )
    # source_kind_totals has one row per source kind, so it is safe to broadcast.
    anomalies = (
        lookup_join(
            counts.filter(F.col("habit_devices") >= MIN_BEHAVIOUR_DEVICES),
            behaviour_totals,
            ["source_kind", "habit"],
        )
        .join(F.broadcast(source_kind_totals), "source_kind")
        .withColumns(
            {
                "share": F.expr("habit_devices / devices"),
                "usual_share": F.expr(
                    "(all_habit_devices - habit_devices + 1) / (all_devices - devices + 2)"
                ),
                "flagged_share": F.expr("habit_flagged / habit_devices"),
            }
        )
        .filter(share >= baseline * MIN_LIFT)
        .filter(
            F.col("flagged_share") <= F.col("usual_flagged_share") * KNOWN_FLAG_FACTOR
        )
        .withColumn("surprise", F.col("devices") * kl_divergence + selection_correction)
        .filter(F.col("surprise") > log(1 / SIGNIFICANCE_LEVEL))
        .withColumn(
            "is_alert", F.col("surprise") > F.log(num_tests / SIGNIFICANCE_LEVEL)
        )
    )
    output_columns = [
        "devices",
        "habit",
        "habit_devices",
        "share",
        "usual_share",
        "flagged_share",
        "surprise",
        "is_alert",
    ]
    return keep_first(
        anomalies,
        SOURCE_KEY,
        output_columns,
        order=F.struct(-F.col("surprise"), "habit"),
    )


def novel_fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites and campaigns with anomalous behaviour that fraud verdicts do not explain."""
    return find_unexplained_behaviours(
        read_events(spark, data_dir), read_fraud(spark, data_dir)
    )
