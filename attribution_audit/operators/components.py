"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node picks the lowest-hashed node among itself and its neighbours as its
representative, and the graph is contracted onto those representatives. Regardless of topology, each
iteration is expected to remove a constant fraction of the nodes, so a long chain takes a logarithmic
number of iterations and each one is cheaper than the last.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.operators.lookup import lookup_join
from attribution_audit.sinks.workspace import StagingArea


def connected_components(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its component's representative, ``leader``.

    The result reads from ``staging`` and must be consumed before the staging area is closed.
    """
    mappings = []
    edges = staging.save(edges)
    for iteration in count():
        mappings.append(staging.save(_choose_representatives(edges, iteration)))
        edges = staging.save(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    # Compose the mappings in reverse, smallest graph first, so each join is only as large as its own iteration.
    representatives = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = representatives.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        joined = lookup_join(mapping, final_mapping, ["leader"], "left")
        representatives = joined.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return representatives


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    endpoints = F.col("a_leader"), F.col("b_leader")
    return (
        edges.filter(endpoints[0] != endpoints[1])
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )
