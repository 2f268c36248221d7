"""Test tokenization, the entropy-coded token store and sequence packing against whole-text tokenizer output."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from attribution_audit.llm.arrays import ByteRows
from attribution_audit.llm.packing import pack_sequences
from attribution_audit.llm.rans import (
    PRECISION,
    CorruptBlockError,
    RansCoder,
    scale_counts,
)
from attribution_audit.llm.token_store import TokenStore
from attribution_audit.llm.tokenizer import ID_TYPE, CachedWordEncoder, tokenizer_file
from attribution_audit.session import session_options
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
NO_COALESCE_OPTIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZé́ßΣ東😀1.,'$|_\ufdd0",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def unpack_token_ids(packed: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed, ID_TYPE).tolist())


def encode_whole_text(tokenizer: Tokenizer, text: str | None) -> tuple[int, ...]:
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


def corpus() -> list[tuple]:
    rng = random.Random(2)
    return make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randint(1, 400)))
        for doc_id in rng.sample(range(30, 900), 80)
    ]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoders(request) -> tuple[Tokenizer, CachedWordEncoder]:
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, CachedWordEncoder(tokenizer.to_str(), memory_bytes=4_000)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_whole_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids = encoder.encode(ByteRows.of(pa.array(texts)))
    assert [unpack_token_ids(ids.row(row)) for row in range(len(texts))] == [
        encode_whole_text(tokenizer, text) for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    ids = CachedWordEncoder(tokenizer.to_str()).encode(
        ByteRows.of(pa.array(["first\nsecond"]))
    )
    assert unpack_token_ids(ids.row(0)) == encode_whole_text(tokenizer, "first\nsecond")


@pytest.mark.parametrize(
    "count, alphabet", [(1, 1), (300, 1), (257, 3), (70_001, 5_000), (600_000, 50_000)]
)
def test_segments_decode_independently_and_size_is_near_entropy_bound(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols)
    assert scale_counts(counts).sum() == 1 << PRECISION
    coder = RansCoder(scale_counts(counts))
    encoded, checkpoints = coder.encode(symbols)
    reversed_segments = [
        coder.decode(encoded, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_segments[::-1]), symbols)
    assert 8 * len(encoded) <= -1.02 * np.log2(counts[symbols] / count).sum() + 32


def test_corruption_is_detected_and_isolated_to_its_segment():
    symbols = np.random.default_rng(0).integers(0, 1000, 600_000)
    coder = RansCoder(scale_counts(np.bincount(symbols)))
    encoded, checkpoints = coder.encode(symbols)
    # Flip one bit to simulate corruption.
    corrupted = bytes([encoded[0] ^ 1]) + encoded[1:]
    for stream, checkpoint in [
        (corrupted, checkpoints[0]),
        (encoded[:-400], checkpoints[-1]),
    ]:
        with pytest.raises(CorruptBlockError):
            coder.decode(stream, checkpoint)
    assert np.array_equal(
        coder.decode(corrupted, checkpoints[-1]),
        symbols[checkpoints[-1].first_symbol :],
    )


def test_store_round_trips_documents_in_id_order_and_supports_range_reads(
    spark, output
):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    store = TokenStore(spark, output)
    with session_options(spark, NO_COALESCE_OPTIONS):
        store.write(
            documents(spark, corpus()),
            tokenizer_file(WORD_BPE),
            end_id=2,
            block_tokens=2_000,
        )

    stored_rows = TokenStore(spark, output).documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, (*encode_whole_text(tokenizer, text), 2)) for doc_id, text in corpus()
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_id for doc_id, _ in corpus() if doc_id is not None
    ) + [None]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(unpack_token_ids(row.ids)) for row in stored_rows]
    ).tolist()

    stream = unpack_token_ids(b"".join(row.ids for row in stored_rows))
    start = stored_rows[-40].start + 3
    chunks = store.tokens(start, start + 5_000).orderBy("start").collect()
    assert (
        len(chunks) > 2
        and unpack_token_ids(b"".join(row.ids for row in chunks))
        == stream[start : start + 5_000]
    )


def test_empty_store_is_replaced_only_by_successful_write(spark, output):
    store = TokenStore(spark, output)
    new_df = documents(spark, [(1, "late")])
    store.write(documents(spark, []), tokenizer_file(WORD_BPE), end_id=2)
    with pytest.raises(Exception, match="stopped"):
        store.write(
            new_df.filter("assert_true(doc_id = 0, 'stopped') IS NULL"),
            tokenizer_file(WORD_BPE),
            end_id=2,
        )
    assert store.documents().count() == 0
    store.write(new_df, tokenizer_file(WORD_BPE), end_id=2)
    assert store.documents().count() == 1


def test_packing_splits_into_power_of_two_sequences_numbered_by_bucket(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    expected = Counter()
    for doc_id, text in corpus():
        ids = (*encode_whole_text(tokenizer, text), 1)
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected[doc_id, start, length, len(ids), ids[start : start + length]] += 1
            start += length

    def pack_and_verify(by_id: bool) -> list:
        df = pack_sequences(
            documents(spark, corpus()),
            tokenizer_file(BYTE_BPE),
            1,
            max_length=256,
            by_id=by_id,
        )
        sequences = df.orderBy("sequence_id").collect()
        actual = Counter(
            (
                row.doc_id,
                row.start,
                row.length,
                row.doc_tokens,
                unpack_token_ids(row.ids),
            )
            for row in sequences
        )
        assert actual == expected
        assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
        assert [1 << row.bucket for row in sequences] == sorted(
            row.length for row in sequences
        )
        return sequences

    pack_and_verify(by_id=False)
    with session_options(spark, NO_COALESCE_OPTIONS):
        uncoalesced_result = pack_and_verify(by_id=True)
    assert pack_and_verify(by_id=True) == uncoalesced_result


def test_packing_handles_empty_table_and_rejects_invalid_max_length(spark):
    assert (
        pack_sequences(documents(spark, []), tokenizer_file(BYTE_BPE), end_id=1).count()
        == 0
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            documents(spark, []), tokenizer_file(BYTE_BPE), end_id=1, max_length=1000
        )
