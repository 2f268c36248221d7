"""Test k-d forest and multi-index hashing vector search against brute force."""

import math

import numpy as np
import pytest

from attribution_audit.llm.kd_search import KdForest, KdTree
from attribution_audit.llm.multi_index import (
    CodeTables,
    HashingConfig,
    MultiIndex,
    Rotation,
)
from tests.llm.corpus import with_clashing_columns

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def make_mixed_vectors(dimensions: int) -> dict[int, list[float]]:
    """Generate vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(dimensions)
    matrix = (
        rng.normal(size=(600, dimensions)) * rng.uniform(0.3, 1.5, (600, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist(), start=-100))


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        neighbours = [
            (vec_id, -score) for score, vec_id in scored if vec_id != query_id
        ]
        hits += [
            (query_id, rank, *hit) for rank, hit in enumerate(neighbours[:k], start=1)
        ]
    return sorted(hits)


def collect_sorted(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_kd_forest_matches_brute_force_across_shards(spark):
    vectors = make_mixed_vectors(6) | {800: [0.0] * 6, 810: [3.0], 820: []}
    df = embeddings(
        spark,
        [*vectors.items(), (10, vectors[10]), (20, [99.0] * 6), *INVALID_VECTOR_ROWS],
    )
    hits_df = KdForest(df, scale=4, leaf_rows=8, block_values=300).search(
        df.filter("vec_id % 10 = 0"), k=5
    )
    quantised = {
        vec_id: [math.floor(4 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert collect_sorted(hits_df) == brute_force_top_k(
        quantised, [vec_id for vec_id in quantised if vec_id % 10 == 0], 5
    )


def test_kd_tree_prunes_leaves_for_low_dimensional_and_identical_points():
    class MatmulCountingArray(np.ndarray):
        opened = 0

        def __matmul__(self, other):
            MatmulCountingArray.opened += 1
            return np.asarray(self) @ other

    for points in (
        np.random.default_rng(0).integers(-999, 999, (4096, 3)),
        np.ones((4096, 3), np.int64),
    ):
        tree = KdTree.build(np.arange(4096), points, leaf_rows=8)
        query = np.array([5, -2, 3])
        ids, _ = tree._replace(points=tree.points.view(MatmulCountingArray)).best(
            query, own_id=-1, k=3
        )
        assert ids.tolist() == np.argsort(-(points @ query), kind="stable")[:3].tolist()
    assert MatmulCountingArray.opened < 20


@pytest.mark.parametrize("radius", [0, 5, 8, 23, 60, 128])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.integers(0, 2, 128).astype(bool) ^ (
        rng.random((2000, 128)) < rng.random((2000, 1)) ** 2
    )
    codes = np.packbits(bits, axis=1).view(np.uint64)
    for query_bits, matches in zip(
        bits, CodeTables.build(codes).within(codes[:20], radius)
    ):
        assert (
            matches.tolist()
            == np.flatnonzero((bits != query_bits).sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_is_orthogonal_and_quantises_better_than_random():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(12, 70))[rng.integers(0, 12, 500)] + 0.2 * rng.normal(
        size=(500, 70)
    )
    rotation = Rotation.learn(sample, 64)
    centred = sample - rotation.centre
    random_rotation = np.linalg.qr(rng.normal(size=(70, 64)))[0]
    assert np.allclose(rotation.matrix.T @ rotation.matrix, np.eye(64))
    assert (
        np.abs(centred @ rotation.matrix[:-1]).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


def test_multi_index_has_high_recall_and_exact_scores(spark):
    vectors = make_mixed_vectors(32)
    df = embeddings(
        spark,
        [*vectors.items(), (10, vectors[10]), (800, [0.0] * 32), *INVALID_VECTOR_ROWS],
    )
    hits = collect_sorted(
        MultiIndex(df, HashingConfig(block_values=3000)).search(
            df.filter("vec_id % 5 = 0"), k=10
        )
    )
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 10
    )
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in expected]
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in expected}
    ) >= 0.95 * len(expected)
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert [hit[3] for hit in hits] == pytest.approx(
        [np.dot(vectors[hit[0]], vectors[hit[2]]) for hit in hits], 1e-12
    )


def test_search_radius_expands_when_too_few_candidates_match(spark):
    vectors = {1: [1.0, 0.0], 2: [-1.0, 0.0], 3: [0.0, 2.0], 4: [0.5]}
    df = embeddings(spark, list(vectors.items()))
    assert collect_sorted(
        MultiIndex(df).search(df, k=20, radius=50)
    ) == brute_force_top_k(vectors, vectors, 20)


@pytest.mark.parametrize("index", [KdForest, MultiIndex])
def test_returns_no_hits_for_empty_index_empty_queries_or_self_match(spark, index):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0, 2.0]), *INVALID_VECTOR_ROWS])
    assert index(empty_df).search(single_df, k=3).collect() == []
    single_index = index(single_df)
    assert (
        single_index.search(empty_df, k=3).collect()
        == single_index.search(single_df, k=3).collect()
        == []
    )
