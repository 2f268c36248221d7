"""Approximate largest-inner-product search by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors become binary codes under a rotation learned by iterative quantisation (Gong and Lazebnik,
2011). A code is split into ``m`` substrings, each with a table of its own. Two codes within ``r`` bits
agree to within ``r // m`` bits on some substring, so probing that far in every table retrieves every
code in the radius. Those rows are then ranked by their true inner products.

The radius is not guessed: it is the one that holds the wanted share of the true neighbours of a
sample of the queries, which are found by brute force over all rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import offsets_of, ranges
from attribution_audit.llm.tables import stored
from attribution_audit.llm.vectors import (
    BLOCK_VALUES,
    Hits,
    best_of,
    extent_of,
    index_shards,
    one_per_id,
    search_shards,
    to_every_shard,
    to_matrix,
    top_hits,
    usable_vectors,
)

SUBSTRING_BITS = 16
_ROTATION_STEPS = 30
_BITS_SET = np.bitwise_count(np.arange(1 << SUBSTRING_BITS)).astype(int)


@dataclass(frozen=True)
class Hashing:
    """``bits`` is a multiple of 64. The two samples, chosen by a hash of the id, are all that is collected."""

    bits: int = 128
    recall: float = 0.98
    training_rows: int = 10_000
    calibration_queries: int = 200
    block_values: int = BLOCK_VALUES


class Rotation(NamedTuple):
    """Turns vectors into codes whose Hamming distance follows the inner product.

    Rows are centred, which changes no query's ranking, and get one more component that makes them
    equally long. The largest inner product is then the smallest angle.
    """

    centre: np.ndarray
    length: float
    matrix: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, bits: int) -> "Rotation":
        """Alternate between rounding the rotated sample to signs and rotating it as near to them as possible."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        target = np.random.default_rng(0).standard_normal((len(centre) + 1, bits))
        rotation = cls(
            centre,
            np.linalg.norm(sample - centre, axis=1).max(initial=0) or 1.0,
            target,
        )
        lifted, pull = rotation._lift(sample), 0
        for _ in range(_ROTATION_STEPS):
            # The random start stays in the sum, to settle the directions that the sample leaves open.
            left, _, right = np.linalg.svd(target + pull, full_matrices=False)
            pull = lifted.T @ np.sign(lifted @ left @ right)
        return rotation._replace(matrix=left @ right)

    def _lift(self, rows: np.ndarray) -> np.ndarray:
        scaled = (rows - self.centre) / self.length
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def row_codes(self, rows: np.ndarray) -> np.ndarray:
        return np.packbits(self._lift(rows) @ self.matrix > 0, axis=1).view(np.uint64)

    def query_codes(self, queries: np.ndarray) -> np.ndarray:
        return np.packbits(queries @ self.matrix[:-1] > 0, axis=1).view(np.uint64)


def _table_keys(codes: np.ndarray) -> np.ndarray:
    """Each substring of the codes, with the number of its table above it."""
    substrings = codes.view(np.uint16)
    return np.arange(substrings.shape[-1]) << SUBSTRING_BITS | substrings


class CodeTables(NamedTuple):
    """The tables of one shard, end to end: the rows under a key are ``rows[starts[key]:starts[key + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, codes: np.ndarray) -> "CodeTables":
        keys = _table_keys(codes)
        sizes = np.bincount(keys.ravel(), minlength=keys.shape[1] << SUBSTRING_BITS)
        rows = np.argsort(keys.ravel(), kind="stable") // keys.shape[1]
        return cls(codes, offsets_of(sizes).astype(np.int32), rows.astype(np.int32))

    def within(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each query code, exactly the rows whose codes differ from it in at most ``radius`` bits."""
        keys = _table_keys(queries)
        sizes = np.diff(self.starts)
        tables, filled = keys.shape[1], sizes > 0
        # A code that every table misses differs by more than these allowances in each, so by over the radius.
        flips = [
            np.flatnonzero(_BITS_SET <= (radius - table) // tables)
            for table in range(tables)
        ]
        for code, own_keys in zip(queries, keys, strict=True):
            probes = np.concatenate(
                [key ^ flipped for key, flipped in zip(own_keys, flips, strict=True)]
            )
            probes = probes.compress(filled.take(probes))
            seen = np.zeros(len(self.codes), bool)
            seen[
                self.rows.take(ranges(self.starts.take(probes), sizes.take(probes)))
            ] = True
            candidates = np.flatnonzero(seen)
            yield candidates[
                hamming(self.codes.take(candidates, axis=0), code) <= radius
            ]


def hamming(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The number of differing bits between each code and one other code, or the other code in its row."""
    return sum(
        np.bitwise_count(word ^ other).astype(np.int32)
        for word, other in zip(codes.T, others.T, strict=True)
    )


def _build_shard(
    rotation: Rotation, ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    return ids, vectors, *CodeTables.build(rotation.row_codes(vectors))


def _probe(
    rotation: Rotation, radius: int, k: int, arrays: list[np.ndarray], queries: pa.Table
) -> Iterator[Hits]:
    ids, vectors, *tables = arrays
    matrix = to_matrix(queries["vector"], vectors.shape[1])
    retrieved = CodeTables(*tables).within(rotation.query_codes(matrix), radius)
    for own_id, query, rows in zip(
        queries["vec_id"].to_numpy(), matrix, retrieved, strict=True
    ):
        rows = rows[ids[rows] != own_id]
        # Summed row by row, equal vectors get equal scores wherever they lie; a matrix product may round them apart.
        yield best_of(ids[rows], (vectors[rows] * query).sum(axis=1), k)


def _scan(k: int, arrays: list[np.ndarray], queries: pa.Table) -> Iterator[Hits]:
    ids, vectors = arrays[:2]
    for own_id, query in zip(
        queries["vec_id"].to_numpy(),
        to_matrix(queries["vector"], vectors.shape[1]),
        strict=True,
    ):
        yield best_of(ids[ids != own_id], (vectors @ query)[ids != own_id], k)


def _taking_part(embeddings: DataFrame) -> DataFrame:
    return stored(
        one_per_id(
            usable_vectors(embeddings).filter(F.exists("vector", lambda x: x != 0))
        ),
        "vectors",
    )


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(size)


class MultiIndex:
    """An index of every usable row of ``embeddings``, a table of ``vec_id`` and ``embedding``.

    Rows and queries take no part if their id is null, or their vector is null, zero, or has a null or
    non-finite component. Of vectors that share an id, the one that sorts first counts. A shorter
    vector is filled up with zeros. Other columns are ignored.
    """

    def __init__(self, embeddings: DataFrame, settings: Hashing = Hashing()) -> None:
        if settings.bits <= 0 or settings.bits % 64:
            raise ValueError("bits must be a multiple of 64")
        self._settings = settings
        self._vectors = _taking_part(embeddings)
        extent = extent_of(self._vectors)
        self._shards = extent.blocks(settings.block_values)
        self._dimensions = extent.dimensions
        sample = _sample(self._vectors, settings.training_rows).toArrow()["vector"]
        self._rotation = Rotation.learn(
            to_matrix(sample, extent.dimensions), settings.bits
        )
        self._index = index_shards(
            self._vectors,
            self._shards,
            self._dimensions,
            partial(_build_shard, self._rotation),
        )

    def search(
        self, queries: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the ``k`` nearest rows found for each query.

        A query never finds its own id, and ties go to the smaller id. One with fewer than ``k`` rows in
        the radius is tried again with twice the radius, so it has fewer hits only if the index has
        fewer rows. No rows or no queries give no hits.
        """
        waiting = _taking_part(queries)
        radius = self._calibrate(waiting, k) if radius is None else radius
        answers = []
        while True:
            hits = stored(
                self._ask_all_shards(
                    waiting, partial(_probe, self._rotation, radius), k
                ),
                "hits",
            )
            if radius >= self._settings.bits:
                return reduce(DataFrame.union, answers, hits)
            served = hits.filter(F.col("rank") == k).select("query_id")
            waiting = waiting.join(served.toDF("vec_id"), "vec_id", "left_anti")
            if waiting.isEmpty():
                return reduce(DataFrame.union, answers, hits)
            answers.append(hits.join(served, "query_id", "left_semi"))
            radius = min(2 * radius + SUBSTRING_BITS, self._settings.bits)

    def _ask_all_shards(
        self, queries: DataFrame, search: Callable[..., Iterator[Hits]], k: int
    ) -> DataFrame:
        visits = to_every_shard(queries, self._shards)
        blocks = extent_of(queries).blocks(self._settings.block_values)
        return top_hits(
            search_shards(self._index, visits, blocks, partial(search, k), "double"), k
        )

    def _calibrate(self, queries: DataFrame, k: int) -> int:
        """The least radius that holds the wanted share of the sampled queries' true neighbours."""
        sample = stored(
            _sample(queries, self._settings.calibration_queries), "calibration"
        )
        pairs = self._ask_all_shards(sample, _scan, k).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = (
            self._vectors.join(F.broadcast(pairs), "vec_id")
            .select("query", "vector")
            .toArrow()
        )
        if not pairs.num_rows:
            return self._settings.bits
        asked, found = (to_matrix(column, self._dimensions) for column in pairs.columns)
        distances = hamming(
            self._rotation.row_codes(found), self._rotation.query_codes(asked)
        )
        return int(np.quantile(distances, self._settings.recall, method="higher"))
