"""Propagate fraud risk between publisher sites through shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_placeholder_id
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.history import with_fraud_flag
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.sinks.workspace import StagingArea, materialize
from attribution_audit.sources.tables import read_events, read_fraud

# Weight of a site's own share of flagged devices; the remainder goes to its neighbourhood's risk.
OWN_SHARE_WEIGHT = 0.15
ITERATIONS = 10

SITE_COLUMNS = ("site_id", "devices", "own_share")


def propagate_risk(
    events: DataFrame, fraud: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each site's device count, flagged share and ``risk`` after the given number of iterations.

    Each iteration sets a device's risk to the mean risk of its sites, then sets a site's risk to a
    weighted average of its own flagged share and the mean risk of its devices.
    """
    with StagingArea(events.sparkSession) as staging:
        weighted_edges = staging.save(_build_weighted_edges(events, fraud))
        site_stats = weighted_edges.groupBy("site_id").agg(
            F.sum("weight").alias("devices"),
            (F.sum("flagged") / F.sum("weight")).alias("own_share"),
        )
        edges = staging.save(
            lookup_join(weighted_edges.drop("flagged"), site_stats, ["site_id"])
        )

        site_risk = site_stats.withColumn("risk", F.col("own_share"))
        for _ in range(iterations):
            site_risk = _propagate_step(edges, staging.save(site_risk))
        return materialize(site_risk, "site-risk")


def _build_weighted_edges(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Build edges from sites to ``carrier`` nodes, weighted by the number of devices each node represents.

    Most devices appear on a single site and only propagate its risk back to it. They are collapsed into
    one node per site, so the iterations only process the few shared devices individually.
    """
    edges = (
        events.filter(~is_placeholder_id("site_id") & ~is_placeholder_id("device_id"))
        .select(*DEVICE_KEYS, "site_id")
        .distinct()
    )
    devices = with_fraud_flag(
        edges.groupBy(*DEVICE_KEYS).agg((F.count("*") > 1).alias("is_shared")), fraud
    )
    is_shared = F.col("is_shared")
    carrier_key = F.struct(
        F.when(is_shared, F.struct(*DEVICE_KEYS)).alias("device"),
        F.when(~is_shared, F.col("site_id")).alias("site"),
    )
    return (
        lookup_join(edges, devices, DEVICE_KEYS)
        .groupBy("site_id", carrier_key.alias("carrier"))
        .agg(F.count("*").alias("weight"), F.count_if("flagged").alias("flagged"))
    )


def _propagate_step(edges: DataFrame, site_risk: DataFrame) -> DataFrame:
    carrier_risk = (
        lookup_join(edges, site_risk.select("site_id", "risk"), ["site_id"])
        .groupBy("carrier")
        .agg(F.avg("risk").alias("risk"))
    )
    neighbourhood_risk = F.sum(F.col("risk") * F.col("weight")) / F.col("devices")
    updated_risk = (
        OWN_SHARE_WEIGHT * F.col("own_share")
        + (1 - OWN_SHARE_WEIGHT) * neighbourhood_risk
    )
    return (
        lookup_join(edges, carrier_risk, ["carrier"])
        .groupBy(*SITE_COLUMNS)
        .agg(updated_risk.alias("risk"))
    )


def site_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every site by its own fraud rate and that of the sites it shares devices with."""
    return propagate_risk(read_events(spark, data_dir), read_fraud(spark, data_dir))
