"""Shared vector search helpers: validation, sharding, and merging hits across shards.

Indexed vectors and queries both scale with the data, so neither is broadcast. Both are hash-partitioned
by id into fixed-size blocks, which also avoids skew from duplicate vectors. A task holds one
index shard and one query block in memory at a time.
"""

import io
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import concat_ranges
from attribution_audit.llm.tables import stored

# Approximate number of vector components per index shard or query block.
BLOCK_VALUES = 1 << 20

Hits = tuple[np.ndarray, np.ndarray]


class MatrixShape(NamedTuple):
    """The number of vectors and their maximum dimension."""

    rows: int
    dimensions: int

    def blocks(self, block_values: int) -> int:
        """Return the number of blocks needed at ``block_values`` components per block."""
        return max(1, -(-self.rows * self.dimensions // block_values))


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (as doubles) for rows with a non-null id and only finite components."""
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the vector that sorts first."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def get_matrix_shape(vectors: DataFrame) -> MatrixShape:
    num_rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return MatrixShape(num_rows, dimensions or 1)


def vector_block_id(num_blocks: int) -> Column:
    """Hash ``vec_id`` to a block id in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))


def to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Dropped components would only multiply zeros."""
    vectors = pc.list_slice(vectors.combine_chunks(), 0, dimensions)
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * dimensions, values.dtype)
    matrix[concat_ranges(dimensions * np.arange(len(vectors)), lengths)] = values
    return matrix.reshape(-1, dimensions)


def select_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> Hits:
    """Return the top ``k`` ids and scores by descending score, breaking ties by ascending id."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def build_index_shards(
    vectors: DataFrame,
    num_shards: int,
    dimensions: int,
    build: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Materialize one row per ``shard``, holding the serialized ``arrays`` returned by ``build(ids, vectors)``."""

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *build(table["vec_id"].to_numpy(), to_matrix(table["vector"], dimensions)),
        )
        return pa.table({"shard": table["shard"][:1], "arrays": [buffer.getvalue()]})

    sharded = vectors.withColumn("shard", vector_block_id(num_shards)).groupBy("shard")
    return stored(
        sharded.applyInArrow(build_shard, "shard long, arrays binary"), "vector-index"
    )


def replicate_to_shards(queries: DataFrame, num_shards: int) -> DataFrame:
    """Replicate each query to every ``shard``."""
    return queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_shards - 1)))
    )


def search_shards(
    index: DataFrame,
    probes: DataFrame,
    num_blocks: int,
    search: Callable[[list[np.ndarray], pa.Table], Iterable[Hits]],
    score_type: str,
) -> DataFrame:
    """Run ``search`` for each query on its assigned ``shard``, returning ``query_id``, ``vec_id`` and ``score``."""

    def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        arrays = list(np.load(io.BytesIO(shard["arrays"][0].as_py())).values())
        ids, scores = zip(*search(arrays, queries), strict=True)
        query_id = np.repeat(
            queries["vec_id"].to_numpy(), [len(hit_ids) for hit_ids in ids]
        )
        return pa.table(
            {
                "query_id": query_id,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    probes = probes.join(index.select("shard"), "shard", "left_semi").withColumn(
        "block", vector_block_id(num_blocks)
    )
    group_keys = probes.select(
        F.col("shard").alias("cell_shard"), F.col("block").alias("cell_block")
    ).distinct()
    replicas = group_keys.join(
        index.toDF("cell_shard", "arrays"), "cell_shard"
    ).groupBy("cell_shard", "cell_block")
    hits_schema = f"query_id long, vec_id long, score {score_type}"
    return replicas.cogroup(probes.groupBy("shard", "block")).applyInArrow(
        search_shard, hits_schema
    )


def rank_top_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
