"""Test SimHash fingerprints, near-duplicate pairs and clusters against an all-pairs Python reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from attribution_audit.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
)
from attribution_audit.sinks.workspace import StagingArea
from tests.compare import rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate chains of small edits, so documents in the same cluster can exceed the distance threshold."""
    rng, texts = random.Random(4), []
    for _ in range(4):
        words = generate_text(rng, 500).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    texts += [texts[0].replace("ta", "TA").replace(" ", "\x0b\n")] * 20
    return make_edge_case_rows() + list(
        zip(rng.sample(range(30, 900), len(texts)), texts)
    )


def expected_groups(corpus: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in corpus]
    clusters = list(range(len(corpus)))
    for a, b in combinations(range(len(corpus)), 2):
        if distance(fingerprints[a], fingerprints[b]) <= 2:
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    assignments = [
        (doc_id, cluster)
        for (doc_id, _), cluster in zip(corpus, clusters)
        if doc_id is not None
    ]
    min_doc_ids = {
        cluster: doc_id for doc_id, cluster in sorted(assignments, reverse=True)
    }
    return [
        (doc_id, simhash, min_doc_ids.get(cluster))
        for (doc_id, _), simhash, cluster in zip(corpus, fingerprints, clusters)
    ]


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(1, 128), (2, 1000), (2, 4), (3, 40)]
)
def test_finds_all_near_duplicate_pairs_regardless_of_bucket_splits(
    spark, max_distance, bucket_limit
):
    rng = random.Random(5)
    centre, fingerprints = rng.getrandbits(64), set()
    for bits in (range(64), range(58, 64), range(28, 36)):
        fingerprints |= {
            to_signed_int64(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
            for _ in range(90)
        }
    with StagingArea(spark) as staging:
        df = spark.createDataFrame(
            [(simhash,) for simhash in fingerprints], "fingerprint long"
        )
        actual = set(
            rows(find_near_duplicate_pairs(df, max_distance, bucket_limit, staging))
        )
    assert actual == {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }


def test_clusters_match_brute_force(spark):
    corpus = make_near_duplicate_corpus()
    actual = rows(
        cluster_near_duplicates(documents(spark, corpus)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sorted(actual, key=str) == sorted(expected_groups(corpus), key=str)
    simhash_by_id = {doc_id: simhash for doc_id, simhash, _ in actual}
    assert any(
        distance(simhash, simhash_by_id[component_id]) > 2
        for doc_id, simhash, component_id in actual
        if doc_id != component_id
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    corpus = make_near_duplicate_corpus()
    df = documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(df)
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component_id in expected_groups(corpus)
        if doc_id == component_id
    }
    assert deduplicated_df.columns == df.columns
    assert sorted(rows(deduplicated_df, "doc_id"), key=str) == sorted(
        [(doc_id,) for doc_id, _ in representatives], key=str
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
