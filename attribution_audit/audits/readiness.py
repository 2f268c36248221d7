"""Input completeness checks for report runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_conversion
from attribution_audit.functions.measures import min_if, sum_if
from attribution_audit.functions.periods import PeriodBounds, month_start
from attribution_audit.functions.shards import shard_date
from attribution_audit.settings import PLATFORMS
from attribution_audit.sources.tables import read_events, read_fraud, read_runs


def check_readiness(runs: DataFrame, events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Count missing shard dates and landed rows per run and platform.

    A run is ``ready`` when every day of its month and the day after has a shard, and the fraud feed has
    rows for that month. Otherwise the report would undercount devices or show all of them as clean.
    """
    month = PeriodBounds.month_before(F.col("as_of"))
    expected_shards = runs.select(
        "run_id",
        month.start.alias("period_start"),
        month.end.alias("period_end"),
        F.explode(
            F.sequence(F.unix_date(month.start), F.unix_date(month.day_after))
        ).alias("day"),
    ).withColumns(
        {
            "shard_date": F.date_from_unix_date("day"),
            "os": F.explode(F.lit(list(PLATFORMS))),
        }
    )

    # Pre-aggregate by suffix so that the date is parsed once per shard rather than once per row.
    daily_conversion_counts = (
        events.groupBy("os", "shard_suffix")
        .agg(F.count_if(is_conversion()).alias("conversions"))
        .groupBy("os", shard_date().alias("shard_date"))
        .agg(F.sum("conversions").alias("conversions"))
    )
    monthly_fraud_counts = (
        fraud.filter(is_conversion())
        .groupBy("os", month_start("event_time").alias("period_start"))
        .agg(F.count("*").alias("fraud_rows"))
    )

    is_missing = F.col("conversions").isNull()
    run_keys = ("run_id", "os", "period_start", "period_end")
    coverage = (
        expected_shards.join(daily_conversion_counts, ["os", "shard_date"], "left")
        .groupBy(*run_keys)
        .agg(
            F.count("*").alias("days_needed"),
            F.count_if(is_missing).alias("days_missing"),
            min_if(is_missing, "shard_date").alias("first_missing"),
            sum_if(~is_missing, "conversions").alias("conversion_rows"),
        )
    )
    return (
        coverage.join(monthly_fraud_counts, ["os", "period_start"], "left")
        .select(*coverage.columns, F.zeroifnull("fraud_rows").alias("fraud_rows"))
        .withColumn("ready", (F.col("days_missing") == 0) & (F.col("fraud_rows") > 0))
    )


def period_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the shards and fraud rows for each run's month have landed."""
    return check_readiness(
        read_runs(spark, data_dir),
        read_events(spark, data_dir),
        read_fraud(spark, data_dir),
    )
