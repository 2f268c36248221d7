"""Exact largest-inner-product search with a KD-tree per shard (Friedman, Bentley and Finkel, 1977).

Vectors are put on an integer grid, so scores and bounds are exact. A node is split at the median of
its widest side and keeps the tight box around its rows. No row in a box can score more than the
box's best corner, so nodes are opened in the order of that bound until it falls behind the k-th hit.

The k-th score also passes between shards: every query first searches one shard, and then brings
that shard's k-th score to all the others as a floor.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.tables import stored
from attribution_audit.llm.vectors import (
    BLOCK_VALUES,
    Hits,
    best_of,
    block_of,
    extent_of,
    index_shards,
    one_per_id,
    search_shards,
    to_every_shard,
    to_matrix,
    top_hits,
    usable_vectors,
)

LEAF_ROWS = 512
_NO_FLOOR = np.iinfo(np.int64).min


class KdTree(NamedTuple):
    """A complete tree in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    It holds the ``ids`` and ``points`` from ``spans[i, 0]`` to before ``spans[i, 1]``, in the box whose
    lower and upper corner stand side by side in ``boxes[i]``. The least of its ids is ``least_ids[i]``.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    boxes: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "KdTree":
        """A tree over at least one row. Splits are by rank, so it is balanced however many points are equal."""
        inner_nodes = (1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()) - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        boxes = []
        least_ids = []
        for node in range(2 * inner_nodes + 1):
            first, stop = spans[node]
            rows = order[first:stop]
            inside = points[rows]
            low, high = inside.min(axis=0), inside.max(axis=0)
            boxes.append(np.concatenate([low, high]))
            least_ids.append(ids[rows].min())
            if node < inner_nodes:
                order[first:stop] = rows[
                    np.argsort(inside[:, (high - low).argmax()], kind="stable")
                ]
                spans += [(first, (first + stop) // 2), ((first + stop) // 2, stop)]
        return cls(
            ids[order],
            points[order],
            np.array(spans),
            np.array(boxes),
            np.array(least_ids),
        )

    def best(
        self, query: np.ndarray, own_id: int, k: int, floor: int = _NO_FLOOR
    ) -> Hits:
        """The ``k`` best rows, other than ``own_id``, among those that score at least ``floor``."""
        corner = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        ids = scores = np.empty(0, np.int64)
        # Hits and nodes are compared as (-score, id), so a box that can only tie is opened only for a smaller id.
        worst = (-int(floor), np.inf)
        frontier = [(-int(self.boxes[0] @ corner), int(self.least_ids[0]), 0)]
        while frontier and frontier[0][:2] < worst:
            node = heapq.heappop(frontier)[2]
            if 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(
                        frontier,
                        (
                            -int(self.boxes[child] @ corner),
                            int(self.least_ids[child]),
                            child,
                        ),
                    )
                continue
            rows = slice(*self.spans[node])
            leaf_ids = self.ids[rows]
            leaf_scores = self.points[rows] @ query
            good = np.flatnonzero((leaf_scores >= -worst[0]) & (leaf_ids != own_id))
            if len(good):
                ids, scores = best_of(
                    np.append(ids, leaf_ids[good]),
                    np.append(scores, leaf_scores[good]),
                    k,
                )
                if len(ids) == k:
                    worst = (-int(scores[-1]), int(ids[-1]))
        return ids, scores


def _traverse(k: int, arrays: list[np.ndarray], queries: pa.Table) -> Iterator[Hits]:
    tree = KdTree(*arrays)
    matrix = to_matrix(queries["vector"], tree.points.shape[1])
    reach = np.abs(tree.boxes[0].reshape(2, -1).astype(float)).max(axis=0)
    if (np.abs(matrix.astype(float)) @ reach).max() >= 2.0**63:
        raise OverflowError("scores may not fit 64 bits; choose a smaller scale")
    floors = queries["floor"].fill_null(_NO_FLOOR).to_numpy()
    for query, own_id, floor in zip(
        matrix, queries["vec_id"].to_numpy(), floors, strict=True
    ):
        yield tree.best(query, own_id, k, floor)


class KdForest:
    """An index of every usable row of ``embeddings``, with each component ``x`` taken as ``floor(scale * x)``.

    Rows and queries take no part if their ``vec_id`` is null, or their ``embedding`` is null or has a null
    or non-finite component. Zero vectors do take part. Of vectors that share an id, the one that sorts
    first counts. A shorter vector is filled up with zeros. Other columns are ignored.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        scale: int = 256,
        leaf_rows: int = LEAF_ROWS,
        block_values: int = BLOCK_VALUES,
    ) -> None:
        self._scale = scale
        self._block_values = block_values
        points = self._on_grid(embeddings)
        extent = extent_of(points)
        self._shards = extent.blocks(block_values)
        self._index = index_shards(
            points,
            self._shards,
            extent.dimensions,
            partial(KdTree.build, leaf_rows=leaf_rows),
        )

    def _on_grid(self, embeddings: DataFrame) -> DataFrame:
        grid = F.transform("vector", lambda x: F.floor(x * self._scale))
        return stored(
            one_per_id(usable_vectors(embeddings)).withColumn("vector", grid), "grid"
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best rows, or all if fewer.

        A query never finds its own id, and ties go to the smaller id. No rows or no queries give no hits.
        Vectors so large that a score might not fit 64 bits fail the job rather than give a wrong one.
        """
        queries = self._on_grid(queries)
        home = block_of(self._shards)
        blocks = extent_of(queries).blocks(self._block_values)
        traverse = partial(_traverse, k)

        at_home = queries.withColumns(
            {"shard": home, "floor": F.lit(None).cast("long")}
        )
        first_hits = stored(
            search_shards(
                self._index, at_home, -(-blocks // self._shards), traverse, "long"
            ),
            "hits",
        )
        floors = first_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        elsewhere = to_every_shard(
            queries.join(floors, "vec_id", "left"), self._shards
        ).filter(F.col("shard") != home)
        return top_hits(
            first_hits.union(
                search_shards(self._index, elsewhere, blocks, traverse, "long")
            ),
            k,
        )
