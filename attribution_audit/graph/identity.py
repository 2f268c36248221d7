"""Identity resolution for device ids that share a handset, an advertising id or an account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import is_placeholder_id, is_fraud
from attribution_audit.operators.components import connected_components
from attribution_audit.operators.distances import find_nearest_sources
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.history import flagged_devices
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.sinks.workspace import StagingArea, materialize
from attribution_audit.sources.tables import read_events, read_fraud

EVENT_IDENTIFIERS = ("imei",)
FRAUD_IDENTIFIERS = ("advertising_id", "idfa", "customer_user_id")


def _device_node() -> Column:
    """Pack the device keys into a ``node`` struct that sorts by id and then by platform."""
    return F.struct(*DEVICE_KEYS).alias("node")


def _build_identifier_edges(df: DataFrame, identifier_cols: Sequence[str]) -> DataFrame:
    """Build distinct edges from devices (``node``) to their identifiers (``group``), excluding placeholder ids."""
    return (
        df.filter(~is_placeholder_id("device_id"))
        .unpivot(list(DEVICE_KEYS), list(identifier_cols), "kind", "value")
        .filter(~is_placeholder_id("value"))
        .distinct()
        .select(_device_node(), F.struct("value", "kind").alias("group"))
    )


def _shared(edges: DataFrame) -> DataFrame:
    """Keep edges whose identifier is shared by multiple devices, adding its minimum device as ``least``."""
    group_stats = edges.groupBy("group").agg(
        F.min("node").alias("least"), F.count("*").alias("members")
    )
    return lookup_join(
        edges, group_stats.filter(F.col("members") > 1).drop("members"), ["group"]
    )


def cluster_devices(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Return every device with its cluster's minimum device, size and flagged device count.

    Devices that share an identifier are linked to the minimum device among them, which yields the same
    connected components as linking every pair.
    """
    identifier_edges = _shared(
        _build_identifier_edges(events, EVENT_IDENTIFIERS).unionByName(
            _build_identifier_edges(fraud, FRAUD_IDENTIFIERS)
        )
    )
    device_edges = identifier_edges.select(
        F.col("node").alias("a"), F.col("least").alias("b")
    ).filter(F.col("a") != F.col("b"))
    device_records = events.select(
        *DEVICE_KEYS, F.lit(False).alias("flagged")
    ).unionByName(fraud.select(*DEVICE_KEYS, is_fraud().alias("flagged")))
    devices = (
        device_records.filter(~is_placeholder_id("device_id"))
        .groupBy(*DEVICE_KEYS)
        .agg(F.bool_or("flagged").alias("flagged"))
    )
    with StagingArea(events.sparkSession) as staging:
        components = connected_components(device_edges, staging)
        members = materialize(
            lookup_join(
                devices.select(_device_node(), "flagged"), components, ["node"], "left"
            ),
            "clusters",
        )

    connected = members.filter(F.col("leader").isNotNull())
    isolated = members.filter(F.col("leader").isNull())
    cluster_stats = connected.groupBy("leader").agg(
        F.min("node").alias("least"),
        F.count("*").alias("cluster_size"),
        F.count_if("flagged").alias("flagged_devices"),
    )
    singleton_clusters = isolated.withColumns(
        {
            "least": F.col("node"),
            "cluster_size": F.lit(1),
            "flagged_devices": F.col("flagged").cast("bigint"),
        }
    )
    return (
        lookup_join(connected, cluster_stats, ["leader"])
        .unionByName(singleton_clusters)
        .select(
            "node.os",
            "node.device_id",
            F.col("least.os").alias("cluster_os"),
            F.col("least.device_id").alias("cluster_device_id"),
            "cluster_size",
            "flagged_devices",
        )
    )


def compute_hops_to_fraud(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Return the nearest flagged device and hop count for each unflagged device reachable via shared handsets."""
    with StagingArea(events.sparkSession) as staging:
        edges = staging.save(
            _shared(_build_identifier_edges(events, EVENT_IDENTIFIERS)).drop("least")
        )
        flagged_nodes = flagged_devices(fraud).select(_device_node())
        distances = find_nearest_sources(
            edges,
            lookup_join(edges.select("node").distinct(), flagged_nodes, ["node"]),
            staging,
        )
        reachable_devices = distances.filter(F.col("hops") > 0).select(
            "node.os",
            "node.device_id",
            "hops",
            F.col("source.os").alias("nearest_os"),
            F.col("source.device_id").alias("nearest_device_id"),
        )
        return materialize(reachable_devices, "hops")


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve device ids into clusters to detect device farms that inflate unique device counts."""
    return cluster_devices(read_events(spark, data_dir), read_fraud(spark, data_dir))


def hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged devices connected to flagged devices through shared handsets, at any number of hops."""
    return compute_hops_to_fraud(
        read_events(spark, data_dir), read_fraud(spark, data_dir)
    )
