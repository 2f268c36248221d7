"""Install fraud signals: click-to-install time and bursts of device ID resets on a handset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, is_placeholder_id
from attribution_audit.functions.measures import min_if, sum_if
from attribution_audit.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    days,
    seconds_between,
    time_bucket_index,
)
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.operators.running import running_total
from attribution_audit.plans.history import with_fraud_flag
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.settings import FAST_INSTALL_SECONDS
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import read_events, read_fraud

LAG_PERCENTILES = (10, 50, 90)

# Minimum number of new device IDs within 24 hours for a handset to be considered suspicious.
MIN_PEAK_DEVICES = 3


def profile_click_lags(events: DataFrame) -> DataFrame:
    """Compute each network's click-to-install time distribution in seconds, with exact percentiles.

    Percentiles are derived from a cumulative histogram of the distinct lags, which avoids collecting
    all of a network's lags in a single partition.
    """
    network_keys = ("os", "media_source")
    time_columns = ("attributed_touch_time", "install_time")
    lag = F.col("lag")
    histogram = (
        events.filter(
            (F.col("attributed_touch_type") == "click") & all_not_null(*time_columns)
        )
        .select("device_id", *network_keys, *time_columns)
        .distinct()
        .groupBy(*network_keys, seconds_between(*time_columns).alias("lag"))
        .agg(F.count("*").alias("installs"))
    )
    cumulative_histogram = running_total(
        histogram, network_keys, F.floor(lag / MINUTE), ["lag"], F.col("installs")
    )
    return cumulative_histogram.groupBy(*network_keys).agg(
        F.sum("installs").alias("installs"),
        sum_if(lag < 0, "installs").alias("negative"),
        sum_if((lag >= 0) & (lag < FAST_INSTALL_SECONDS), "installs").alias(
            "under_10s"
        ),
        sum_if(lag > DAY, "installs").alias("over_1d"),
        *(
            min_if(F.col("running") * 100 >= F.col("group_total") * p, "lag").alias(
                f"p{p}"
            )
            for p in LAG_PERCENTILES
        ),
    )


def find_device_id_resets(
    events: DataFrame, fraud: DataFrame, min_peak: int = MIN_PEAK_DEVICES
) -> DataFrame:
    """Find handsets on which at least ``min_peak`` device IDs were first seen within 24 hours."""
    first_seen = materialize(
        events.filter(
            all_not_null("install_time")
            & ~is_placeholder_id("imei")
            & ~is_placeholder_id("device_id")
        )
        .groupBy("imei", *DEVICE_KEYS)
        .agg(F.min("install_time").alias("appeared_at")),
        "appearances",
    )
    candidate_imeis = (
        first_seen.groupBy("imei").count().filter(F.col("count") >= min_peak)
    )
    candidate_devices = materialize(
        with_fraud_flag(
            lookup_join(first_seen, candidate_imeis, ["imei"], "left_semi"), fraud
        ),
        "crowded-handsets",
    )

    # Sweep line: a device first seen at t counts toward every 24-hour window starting in (t - 1 day, t].
    # A zero-delta row samples the running count at each t, and sorts before any deltas with the same timestamp.
    appeared_at = F.col("appeared_at")
    new_device_count = F.col("count")
    sweep_points = F.stack(
        F.lit(3),
        *(appeared_at - days(1), F.lit(True), new_device_count),
        *(appeared_at, F.lit(False), new_device_count * 0),
        *(appeared_at, F.lit(True), -new_device_count),
    ).alias("moment", "is_change", "change")
    deltas = (
        candidate_devices.groupBy("imei", "appeared_at")
        .count()
        .select("imei", sweep_points)
    )
    hour_bucket = time_bucket_index(F.col("moment"), HOUR)
    running_counts = running_total(
        deltas, ["imei"], hour_bucket, ["moment", "is_change"], F.col("change")
    )
    peaks = (
        running_counts.filter(~F.col("is_change") & (F.col("running") >= min_peak))
        .groupBy("imei")
        .agg(
            F.max("running").alias("peak_devices"),
            F.min_by("moment", F.struct(-F.col("running"), "moment")).alias(
                "peak_start"
            ),
        )
    )
    imei_counts = candidate_devices.groupBy("imei").agg(
        F.count("*").alias("devices"), F.count_if("flagged").alias("flagged_devices")
    )
    return imei_counts.join(peaks, "imei")


def touch_to_install_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile click-to-install times: very short ones suggest hijacking, very long ones click flooding."""
    return profile_click_lags(read_events(spark, data_dir))


def imei_reset_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find handsets that inflate unique-device counts by resetting their device ID."""
    return find_device_id_resets(
        read_events(spark, data_dir), read_fraud(spark, data_dir)
    )
