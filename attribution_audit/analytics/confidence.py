"""Statistical significance of differences between partner fraud rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.plans.partners import count_period_devices
from attribution_audit.schemas import SLICE_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sources.tables import read_events, read_fraud

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_fraud_share_intervals(counts: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute the Wilson interval of each active partner's fraud share and its ``standing`` against the others.

    Published rates can be misleading for small samples, such as one fraudulent device out of two. A partner is
    ``worse`` or ``better`` only if its whole interval is above or below the pooled share of the slice's other partners.
    """
    fraud, total = F.col("fraud"), F.col("total")
    center = (fraud + z**2 / 2) / (total + z**2)
    half_width = z * F.sqrt(fraud * (1 - fraud / total) + z**2 / 4) / (total + z**2)
    slice_window = Window.partitionBy(*SLICE_KEYS)
    intervals = counts.filter(total > 0).select(
        *SLICE_KEYS,
        "partner",
        "fraud",
        "total",
        F.when(fraud == 0, 0.0).otherwise(center - half_width).alias("share_low"),
        F.when(fraud == total, 1.0).otherwise(center + half_width).alias("share_high"),
        F.try_divide(
            F.sum(fraud).over(slice_window) - fraud,
            F.sum(total).over(slice_window) - total,
        ).alias("others_share"),
    )
    standing = (
        F.when(F.col("share_low") > F.col("others_share"), "worse")
        .when(F.col("share_high") < F.col("others_share"), "better")
        .otherwise("unclear")
    )
    return intervals.withColumn("standing", standing)


def partner_fraud_confidence(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each partner's fraud rate as significantly high, significantly low or inconclusive."""
    return compute_fraud_share_intervals(
        count_period_devices(
            read_events(spark, data_dir), read_fraud(spark, data_dir), settings
        )
    )
