"""Draw a reproducible stratified sample of the report's devices for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_fraud, salt
from attribution_audit.operators.firsts import ARRIVAL_COLUMN
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.devices import get_credited_devices
from attribution_audit.schemas import PLATFORM_KEYS, SLICE_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sources.tables import read_events, read_fraud

SAMPLE_SIZE = 20
SAMPLE_SALT_BUCKETS = 256
STRATUM_KEYS = (*PLATFORM_KEYS, "partner", "segment")


def draw_stratified_sample(
    events: DataFrame,
    fraud: DataFrame,
    settings: ReportSettings,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` fraud and ``size`` clean devices per platform and partner, with a sampling ``weight``.

    Rows are ranked by a hash of the seed, stratum and ingest sequence number, so the sample does not
    depend on the table's physical layout. The top-N selection runs per salt bucket first and then per
    stratum, so that no task sorts a whole stratum, regardless of sample size.
    """
    devices = get_credited_devices(
        events, fraud, settings, [ARRIVAL_COLUMN], ["fraud_reason"]
    ).withColumn("segment", F.when(is_fraud(), "Fraud").otherwise("Clean"))
    sort_key = F.xxhash64(F.lit(seed), *STRATUM_KEYS, ARRIVAL_COLUMN)
    sampled = devices
    for partition_keys in ([*STRATUM_KEYS, salt(SAMPLE_SALT_BUCKETS)], STRATUM_KEYS):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(sort_key, ARRIVAL_COLUMN)
        )
        sampled = sampled.withColumn("place", rank).filter(F.col("place") <= size)
    stratum_sizes = devices.groupBy(*STRATUM_KEYS).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return lookup_join(sampled, stratum_sizes, STRATUM_KEYS).select(
        *SLICE_KEYS,
        "device_id",
        ARRIVAL_COLUMN,
        "partner",
        "segment",
        "stratum_rows",
        weight.alias("weight")
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified random sample of each partner's fraud and clean devices, with sampling weights."""
    return draw_stratified_sample(
        read_events(spark, data_dir), read_fraud(spark, data_dir), settings, size, seed
    )
