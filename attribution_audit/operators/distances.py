"""Multi-source breadth-first search over group memberships rather than pairwise edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.operators.lookup import lookup_join
from attribution_audit.sinks.workspace import StagingArea


def expand_frontier(
    memberships: DataFrame, frontier: DataFrame, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Advance one hop and return the memberships of unvisited groups and the next frontier.

    Visited groups are dropped, since all their members have been reached. Nodes from earlier frontiers
    therefore have no memberships left, and only the current frontier can be revisited.
    """
    visited_groups = (
        lookup_join(memberships, frontier, ["node"])
        .groupBy("group")
        .agg(F.min("source").alias("source"))
    )
    joined = staging.save(lookup_join(memberships, visited_groups, ["group"], "left"))
    members = (
        joined.filter(F.col("source").isNotNull())
        .groupBy("node")
        .agg(F.min("source").alias("source"))
    )
    return joined.filter(F.col("source").isNull()).drop("source"), members.join(
        frontier, "node", "left_anti"
    )


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source. ``memberships`` holds (``node``, ``group``) rows, and nodes in the
    same group are one hop apart. Each iteration goes from the frontier to its groups and on to their
    members, so a group of n nodes costs n rows, not n squared. The search runs until the frontier is
    empty. The result reads from ``staging``.
    """
    next_frontier = sources.select("node", F.col("node").alias("source"))
    levels_path = staging.new_table()
    for hops in count():
        frontier = staging.save(next_frontier, f"{levels_path}/hops={hops}")
        if frontier.isEmpty():
            break
        memberships, next_frontier = expand_frontier(memberships, frontier, staging)
    return memberships.sparkSession.read.parquet(levels_path).select(
        "node", F.col("hops").cast("bigint"), "source"
    )
