"""Estimate install-to-conversion lag percentiles using mergeable quantile summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import (
    credited_partner,
    all_not_null,
    is_conversion,
)
from attribution_audit.functions.times import seconds_between
from attribution_audit.sources.tables import read_events

PERCENTILES = (50, 90, 99)

# The maximum rank error is the group size divided by this value.
PERCENTILE_ACCURACY = 2_000


def estimate_conversion_lags(events: DataFrame) -> DataFrame:
    """Return the exact min/max and approximate percentiles of lag in seconds, per platform, event and partner."""
    estimates = F.percentile_approx(
        "lag", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        events.filter(is_conversion() & all_not_null("install_time", "event_time"))
        .select(
            "os",
            "event_name",
            credited_partner(),
            seconds_between("install_time", "event_time").alias("lag"),
        )
        .groupBy("os", "event_name", "partner")
        .agg(
            F.count("*").alias("row_count"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
        )
    )


def approx_conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each partner's devices take from install to each conversion."""
    return estimate_conversion_lags(read_events(spark, data_dir))
