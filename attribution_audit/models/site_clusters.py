"""Cluster publisher sites by the timing features of their traffic, without using fraud verdicts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null, has_event_name
from attribution_audit.functions.times import seconds_between
from attribution_audit.schemas import TIME_COLUMNS
from attribution_audit.settings import (
    FAST_INSTALL_SECONDS,
    FAST_REGISTRATION_SECONDS,
    REGISTRATION,
    SLOW_INSTALL_SECONDS,
)
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import materialize, new_temp_folder
from attribution_audit.sources.tables import read_events

MIN_REGISTRATIONS = 10
MAX_CLUSTERS = 5
TIMING_FEATURES = ("fast_install", "slow_install", "fast_registration")


def compute_site_features(events: DataFrame) -> DataFrame:
    """Compute the share of registrations meeting each timing condition, per site with enough registrations."""
    install_delay = seconds_between("attributed_touch_time", "install_time")
    registration_delay = seconds_between("install_time", "event_time")
    conditions = (
        install_delay < FAST_INSTALL_SECONDS,
        install_delay > SLOW_INSTALL_SECONDS,
        registration_delay < FAST_REGISTRATION_SECONDS,
    )
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(TIMING_FEATURES, conditions, strict=True)
    )
    return (
        events.filter(
            has_event_name(REGISTRATION) & all_not_null("site_id", *TIME_COLUMNS)
        )
        .groupBy("site_id")
        .agg(F.count("*").alias("registrations"), *shares)
        .filter(F.col("registrations") >= MIN_REGISTRATIONS)
    )


def cluster_sites(
    events: DataFrame, max_clusters: int = MAX_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return the output of :func:`compute_site_features` with each site's k-means ``cluster_no``."""
    sites = materialize(compute_site_features(events), "site-habits")
    if sites.isEmpty():
        return sites.withColumn("cluster_no", F.lit(0).cast("bigint"))
    features_df = sites.withColumn(
        "features", array_to_vector(F.array(*TIMING_FEATURES))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=max_clusters, seed=seed, maxIter=100, tol=1e-6, solver="row").fit(
        features_df
    )
    return model.transform(features_df).select(
        *sites.columns, F.col("prediction").cast("bigint").alias("cluster_no")
    )


def site_behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster sites by their timing features, and store each cluster's size and feature means."""
    sites = cluster_sites(read_events(spark, data_dir))
    means = sites.groupBy("cluster_no").agg(
        F.count("*").alias("sites"),
        *(F.avg(name).alias(name) for name in TIMING_FEATURES)
    )
    StoredTable(spark, output or new_temp_folder(spark, "cluster-means")).replace(means)
    return sites
