"""Test suffix arrays against sorted slices, and substring deduplication against a brute-force window scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attribution_audit.llm.repeats import (
    EXCERPT_WIDTHS_BY_FREQUENCY,
    deduplicate_substrings,
)
from attribution_audit.llm.suffix_array import shares_prefix, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_remove_repeats(rows: list[tuple], window: int) -> dict:
    """Map each document ID to its original byte length, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return results


def outcome(row) -> tuple:
    return row.n_bytes, [tuple(span) for span in row.removed], row.kept


def make_repetitive_corpus(window: int) -> list[tuple]:
    rng = random.Random(window)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 12)
    long_text = generate_text(rng, 30_000)
    window_text = "".join(rng.choices("ABCDEFGHIJ", k=window))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[40_000:70_000],
        passage,
        passage,
        "ab" * 300,
        "b" + "ab" * 70,
        window_text,
    ]
    texts += [
        f"<{window_text}>",
        f"[{window_text[:-1]}]",
        window_text[: window // 2],
        window_text[window // 2 :],
    ]
    for _ in range(60):
        excerpt = passage[slice(*sorted(rng.sample(range(len(passage)), 2)))]
        texts.append(
            generate_text(rng, 20)
            + excerpt
            + generate_text(rng, 2)
            + line
            + generate_text(rng, 9) * rng.randint(1, 5)
        )
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20]), max_size=60
    ).map(b"".join),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_to_requested_depth(data, depth):
    order = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    assert sorted(order) == list(range(len(data)))
    order = order[order <= len(data) - depth]
    prefixes = [data[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)
    matches_previous = [
        index > 0 and prefix == prefixes[index - 1]
        for index, prefix in enumerate(prefixes)
    ]
    assert (
        shares_prefix(np.frombuffer(data, np.uint8), order, depth).tolist()
        == matches_previous
    )


def test_pointer_refinement_by_earlier_groups_preserves_sort_order():
    data = "".join(
        random.Random(0).choices(["abcabcabc", "abcabcab", "c"], k=20_000)
    ).encode()
    prefixes = [
        data[start : start + 100]
        for start in build_suffix_array(np.frombuffer(data, np.uint8), 100)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "window, widths",
    [(100, EXCERPT_WIDTHS_BY_FREQUENCY), (100, {2: 16, 8: 4, 30: 1}), (21, {5: 3})],
)
def test_deduplication_matches_brute_force_regardless_of_bucket_splits(
    spark, window, widths
):
    rows = make_repetitive_corpus(window)
    actual = deduplicate_substrings(documents(spark, rows), window, widths).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: outcome(row) for row in actual} == brute_force_remove_repeats(
        rows, window
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rng = random.Random(3)
    text = generate_text(rng, 50)
    shared_text = generate_text(rng, 50)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"A{shared_text}"),
        (2, f"B{shared_text}"),
    ]
    kept_sizes = [
        (row.doc_id, len(row.kept))
        for row in deduplicate_substrings(documents(spark, rows)).collect()
    ]
    full_sizes = [len(text.encode()), len(shared_text.encode()) + 1]
    assert sorted(kept_sizes, key=str) == sorted(
        [(1, full_sizes[0]), (1, full_sizes[0]), (None, 0), (2, 1), (2, full_sizes[1])],
        key=str,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    actual = deduplicate_substrings(documents(spark, rows)).collect()
    assert {row.doc_id: outcome(row) for row in actual} == brute_force_remove_repeats(
        rows, 100
    )
