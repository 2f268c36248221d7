"""Analyses that use only the fraud feed: source subnets, rejected revenue and detection lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    is_conversion,
    is_fraud,
)
from attribution_audit.functions.periods import month_start
from attribution_audit.operators.firsts import keep_first
from attribution_audit.operators.running import running_total
from attribution_audit.schemas import DEVICE_KEYS, DEVICE_EVENT_KEYS
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import read_fraud

MIN_SUBNET_DEVICES = 3

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_AMOUNT = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"


def rank_subnets(fraud: DataFrame, min_devices: int = MIN_SUBNET_DEVICES) -> DataFrame:
    """Rank IPv4 /24 subnets with at least ``min_devices`` fraudulent devices by descending device count."""
    rejected_events = fraud.filter(
        is_fraud() & all_not_null("device_id") & F.col("ip").rlike(_IPV4)
    )
    rejected_events = rejected_events.withColumn(
        "prefix", F.substring_index("ip", ".", 3)
    )
    device_count = F.count_distinct(*DEVICE_KEYS).alias("devices")
    subnet_counts = rejected_events.groupBy("prefix").agg(
        device_count,
        F.count_distinct("ip").alias("addresses"),
        F.count_distinct("site_id").alias("sites"),
    )
    top_reasons = (
        rejected_events.groupBy("prefix", "fraud_reason")
        .agg(device_count)
        .groupBy("prefix")
        .agg(
            F.min_by("fraud_reason", F.struct(-F.col("devices"), "fraud_reason")).alias(
                "top_reason"
            )
        )
    )
    subnets = materialize(
        subnet_counts.filter(F.col("devices") >= min_devices).join(
            top_reasons, "prefix"
        ),
        "subnets",
    )

    # Bucket by device count and first octet, which limits each bucket to 65,536 subnets.
    octets = F.split("prefix", r"\.").cast("array<int>")
    ranked = running_total(subnets, [], octets[0] - F.col("devices") * 256, [octets])
    return ranked.select(
        F.concat("prefix", F.lit(".0/24")).alias("subnet"),
        "devices",
        "addresses",
        "sites",
        "top_reason",
        F.col("running").alias("position"),
    )


def sum_rejected_revenue(fraud: DataFrame) -> DataFrame:
    """Sum fraudulent payments as exact decimals per month, partner and currency, and count unparseable amounts."""
    payments = keep_first(
        fraud.filter(is_conversion() & all_not_null("event_time")),
        [*DEVICE_EVENT_KEYS, "event_time"],
        [credited_partner(), "fraud_reason", "event_revenue", "event_revenue_currency"],
    ).filter(is_fraud() & all_not_null("event_revenue"))
    amount = F.when(
        F.col("event_revenue").rlike(_AMOUNT),
        F.col("event_revenue").try_cast("decimal(28,2)"),
    )
    return (
        payments.withColumn("amount", amount)
        .groupBy(
            month_start("event_time").alias("event_month"),
            "os",
            "partner",
            F.upper("event_revenue_currency").alias("currency"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("amount").isNull()).alias("unreadable"),
            F.sum(F.zeroifnull("amount")).alias("revenue"),
        )
    )


def compute_detection_lag_cdf(fraud: DataFrame) -> DataFrame:
    """Compute the CDF of first-verdict detection lag in days per fraud reason, and flag the 95th percentile."""
    required_columns = ("fraud_reason", "event_time", "detection_date")
    lag_days = F.greatest(
        F.datediff("detection_date", F.to_date("event_time")), F.lit(0)
    ).cast("bigint")
    histogram = (
        keep_first(fraud.filter(is_conversion()), DEVICE_EVENT_KEYS, required_columns)
        .filter(all_not_null(*required_columns))
        .groupBy("os", "fraud_reason", lag_days.alias("lag_days"))
        .agg(F.count("*").alias("verdicts"))
    )
    reason_window = Window.partitionBy("os", "fraud_reason")
    total = F.sum("verdicts").over(reason_window)
    cumulative = F.sum("verdicts").over(reason_window.orderBy("lag_days"))
    prev_cumulative = cumulative - F.col("verdicts")
    return histogram.withColumns(
        {
            "known_share": cumulative / total,
            "is_p95": (cumulative * 100 >= total * 95)
            & (prev_cumulative * 100 < total * 95),
        }
    )


def fraud_subnet_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the IPv4 subnets shared by several rejected devices."""
    return rank_subnets(read_fraud(spark, data_dir))


def rejected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the deposits on rejected events after deduplicating payments."""
    return sum_rejected_revenue(read_fraud(spark, data_dir))


def detection_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection lag in days per fraud reason, to help decide when a month can be closed."""
    return compute_detection_lag_cdf(read_fraud(spark, data_dir))
