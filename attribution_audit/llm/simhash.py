"""Near-duplicate clustering using SimHash and a deletion-variant index (HmSearch; Zhang et al., 2013).

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment
differs in at most one bit. Each segment is indexed unchanged and with each bit in turn as a wildcard,
so an equi-join finds the pair as a candidate, and its full distance is then verified.

Only distinct fingerprints are indexed, so exact duplicates collapse to one row. A signature shared by
too many fingerprints is not joined: its remaining bits are split and indexed recursively until every
bucket is small. This does not lose any matching pair.
"""

import json
from functools import partial, reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows, concat_ranges
from attribution_audit.llm.documents import select_keyed_texts, map_texts, row_key
from attribution_audit.llm.tables import low_memory_writes, stored
from attribution_audit.operators.components import connected_components
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.sinks.workspace import StagingArea

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# A bucket with more fingerprints than this is split further instead of being self-joined.
BUCKET_LIMIT = 128

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class Signature(NamedTuple):
    """Bit masks for a bucket: its pairs match on the ``fixed`` bits and differ on the ``wild`` (wildcard) bits."""

    fixed: int = 0
    wild: int = 0

    def variants(self, max_distance: int) -> list["Signature"]:
        """Return child signatures such that every near-duplicate pair under this one shares at least one."""
        free_bits = [
            1 << bit for bit in range(BITS) if not (self.fixed | self.wild) >> bit & 1
        ]
        remaining_distance = max_distance - self.wild.bit_count()
        num_segments = remaining_distance // 2 + 1
        children = []
        for index in range(num_segments):
            segment = free_bits[
                len(free_bits)
                * index
                // num_segments : len(free_bits)
                * (index + 1)
                // num_segments
            ]
            fixed_mask = self.fixed | sum(segment)
            children.append(Signature(fixed_mask, self.wild))
            # A pair missed by the earlier segments differs in at least two bits in each, which may exhaust the distance.
            if remaining_distance > 2 * index:
                children += [
                    Signature(fixed_mask ^ bit, self.wild | bit) for bit in segment
                ]
        return children


def _compute_fingerprints(shingle_words: int, texts: ByteRows) -> pa.Array:
    # Normalize to one space after every word, so each shingle is a slice of the text.
    normalized = ByteRows.of(
        pa.array(
            [
                b" ".join([*texts.row(row).lower().split(), b""])
                for row in range(len(texts))
            ]
        )
    )
    word_starts = np.concatenate([[0], np.flatnonzero(normalized.data == 0x20) + 1])
    first_word = np.searchsorted(word_starts, normalized.offsets)
    word_counts = np.diff(first_word)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row = np.repeat(np.arange(len(texts)), shingle_counts)
    start_word = concat_ranges(first_word[:-1], shingle_counts)
    starts = word_starts[start_word]
    ends = word_starts[start_word + np.minimum(word_counts, shingle_words)[row]] - 1

    shingles = map(
        normalized.data.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(row * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text hashes to zero.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _index(members: DataFrame, children: list[tuple[int, Signature]]) -> DataFrame:
    """Explode each row's ``signature`` into its child signature ids, with the masked fingerprint as ``value``."""
    # The number of signatures is bounded by the distance alone, regardless of the number of fingerprints.
    by_parent = [[] for _ in range(max(parent_id for parent_id, _ in children) + 1)]
    for signature_id, (parent_id, signature) in enumerate(children):
        fixed_mask, wildcard_mask = (
            np.array(signature, np.uint64).view(np.int64).tolist()
        )
        by_parent[parent_id].append(
            {"signature": signature_id, "fixed": fixed_mask, "wild": wildcard_mask}
        )
    variants = F.from_json(
        F.lit(json.dumps(by_parent)),
        "array<array<struct<signature int, fixed long, wild long>>>",
    )
    indexed = members.select("fingerprint", F.inline(variants[F.col("signature")]))
    return indexed.select(
        "signature", F.expr("fingerprint & fixed").alias("value"), "wild", "fingerprint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int, staging: StagingArea
) -> DataFrame:
    """Return every pair ``a`` < ``b`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    # Wildcards and the last few bits cannot be split further, and can leave this many fingerprints in a bucket.
    bucket_limit = max(bucket_limit, 1 << max_distance)
    bucket_keys = ["signature", "value"]
    members, signatures_to_split = fingerprints.select(
        F.lit(0).alias("signature"), "fingerprint"
    ), {0: Signature()}
    pair_dfs = []
    while signatures_to_split:
        children = [
            (signature_id, variant)
            for signature_id, parent in signatures_to_split.items()
            for variant in parent.variants(max_distance)
        ]
        index = _index(members, children)
        candidate_buckets = (
            index.groupBy(*bucket_keys, "wild")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
            )
            .filter("size > 1 AND varying & wild = wild")
            .select(*bucket_keys, (F.col("size") > bucket_limit).alias("crowded"))
        )
        # Both sides grow with the corpus, so always use a sort-merge join rather than a broadcast.
        candidates = staging.save(
            lookup_join(index, candidate_buckets.hint("merge"), bucket_keys)
        )

        small_buckets = candidates.filter("NOT crowded")
        pairs = small_buckets.withColumnRenamed("fingerprint", "a").join(
            small_buckets.select(*bucket_keys, F.col("fingerprint").alias("b")),
            bucket_keys,
        )
        verified = pairs.filter(
            f"a < b AND (a ^ b) & wild = wild AND bit_count(a ^ b) <= {max_distance:d}"
        )
        pair_dfs.append(verified.select("a", "b"))

        members = candidates.filter("crowded").select("signature", "fingerprint")
        signatures_to_split = {
            signature_id: children[signature_id][1]
            for (signature_id,) in members.select("signature").distinct().collect()
        }
    return reduce(DataFrame.union, pair_dfs)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    ``is_first`` marks the document with that id; ties between different texts are broken by the smallest
    ``row_key``. Texts are never truncated. Null, empty and blank texts have fingerprint zero and are
    clustered normally. Duplicate rows each get a result. Rows with a null id are clustered too, and
    ``component_id`` is null only if every id in the cluster is null. Empty input returns no rows.
    Other columns are ignored. ``bucket_limit`` affects partitioning, never the result.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    hashed = stored(
        select_keyed_texts(documents).select("row_key", "doc_id", fingerprint),
        "fingerprints",
    )
    with StagingArea(documents.sparkSession) as staging, low_memory_writes(
        documents.sparkSession
    ):
        distinct = staging.save(
            hashed.groupBy("fingerprint").agg(
                F.min(F.struct("row_key", "doc_id")).alias("first")
            )
        )
        components = connected_components(
            find_near_duplicate_pairs(distinct, max_distance, bucket_limit, staging),
            staging,
        )
        matched = staging.save(
            distinct.join(components.toDF("fingerprint", "leader"), "fingerprint")
        )
        representatives = matched.groupBy("leader").agg(
            F.min("first").alias("first_linked")
        )
        assignments = lookup_join(matched.drop("first"), representatives, ["leader"])
        representative = F.coalesce("first_linked", "first").alias("first")
        clusters = stored(
            distinct.join(assignments, "fingerprint", "left").select(
                "fingerprint", representative
            ),
            "groups",
        )
    return hashed.join(clusters, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first.row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each cluster from ``cluster_near_duplicates``, with all its columns.

    Ties between rows with the same id and text are broken by sorting their other columns as a string.
    """
    representatives = (
        cluster_near_duplicates(documents, shingle_words, max_distance)
        .filter("is_first")
        .select("row_key")
    )
    keyed_rows = documents.select(
        row_key(documents).alias("row_key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    return (
        keyed_rows.join(representatives, "row_key", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
