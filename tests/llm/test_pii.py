"""Test the CRF against brute force, the patterns against reference regexes, and the tagger on held-out text.

All names, addresses and numbers are synthetic.
"""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attribution_audit.llm.arrays import lengths_to_offsets
from attribution_audit.llm.crf import OUTSIDE_LABEL, PackedSequences, LinearChainCrf
from attribution_audit.llm.pii import find_pii, redact_pii
from attribution_audit.llm.pii_examples import generate_synthetic_examples
from attribution_audit.llm.pii_patterns import find_pattern_spans
from attribution_audit.llm.pii_tagger import train_tagger
from tests.compare import rows
from tests.llm.corpus import documents, make_edge_case_rows

PII_FRAGMENTS = [
    *"019 .-+()@_a",
    "255",
    "256",
    "0001",
    "1.2.3",
    "a@b.c",
    "4111 1111",
    "11111111",
    "+49 30",
    "000000000000",
]


def passes_luhn_check(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    crf = LinearChainCrf(rng.normal(size=(3, 7)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 7, (2, lengths.sum()))

    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in np.split(
        crf.weights[:, features].sum(axis=1), lengths_to_offsets(lengths)[1:-1], axis=1
    ):
        paths = np.array(list(product(range(3), repeat=emissions.shape[1])))
        padded = np.pad(paths, ((0, 0), (1, 1)), constant_values=OUTSIDE_LABEL)
        scores = emissions[paths, range(emissions.shape[1])].sum(1) + crf.transitions[
            padded[:, :-1], padded[:, 1:]
        ].sum(1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        best_labels += paths[scores.argmax()].tolist()
        marginals.append([path_probs @ (paths == label) for label in range(3)])
        np.add.at(
            transition_counts, (padded[:, :-1], padded[:, 1:]), path_probs[:, None]
        )

    assert crf.decode(features, lengths).tolist() == best_labels
    sequences = PackedSequences(lengths)
    actual = crf.expectations(features[:, sequences.order], sequences)
    assert np.allclose(
        actual[0], np.hstack(marginals)[:, sequences.order]
    ) and np.allclose(actual[1], transition_counts)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text.encode()) == find_reference_spans(text)


def test_long_digit_runs_do_not_take_quadratic_time():
    assert find_pattern_spans(b"7" * 500_000 + b" @ " + b"0" * 9_000 + b".1.1.1") == [
        ("ip", 500_003, 509_009)
    ]


def test_precision_and_recall_on_held_out_sentences(spark, tagger):
    examples = generate_synthetic_examples(spark, count=600, seed=99).collect()
    results = find_pii(
        documents(spark, [(doc_id, row.text) for doc_id, row in enumerate(examples)]),
        tagger,
    ).collect()
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    predicted_spans = {
        (row.doc_id, *span[:3]): span.by_pattern
        for row in results
        for span in row.spans
    }
    tagger_spans = {
        span for span, by_pattern in predicted_spans.items() if not by_pattern
    }
    assert len(true_spans & predicted_spans.keys()) > 0.95 * len(true_spans)
    assert len(true_spans & tagger_spans) > 0.95 * len(tagger_spans) > 100


def test_offsets_use_code_points_and_tagger_supplements_patterns(spark, tagger):
    text = "Grüße 😀 an jo@example.org, ruf (212) 555-0142 an oder frag Dr. Ada Quill nach 10.0.0.7 am 2024-03-05."
    (result,) = find_pii(documents(spark, [(1, text)]), tagger).collect()
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern)
        for span in result.spans
    ] == [
        ("email", "jo@example.org", True),
        ("phone", "(212) 555-0142", False),
        ("person", "Ada Quill", False),
        ("ip", "10.0.0.7", True),
    ]


def test_redaction_changes_only_pii_spans(spark, tagger):
    long_prefix = "word " * 100_000
    pii_text = "pay 4111 1111 1111 1111 or mail ñu.7@10.0.0.1.example.com now"
    df = documents(spark, [*make_edge_case_rows(), (50, long_prefix + pii_text)])
    expected = documents(
        spark,
        [*make_edge_case_rows(), (50, long_prefix + "pay [CARD] or mail [EMAIL] now")],
    )
    assert redact_pii(df, tagger).columns == df.columns
    assert rows(redact_pii(df, tagger)) == rows(expected)


def test_learns_custom_entity_type_and_skips_invalid_labels(spark):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    examples = [
        (f"é badge KQ{number}  and room {number} too", [("badge", 8, 14)])
        for number in range(1000, 1020)
    ]
    training_df = spark.createDataFrame(
        [*examples, (None, None), ("", None), ("odd", [(None, 0, 3), None])], schema
    )
    df = documents(spark, [(1, "with ZX4821 in 1999 only")])
    assert rows(redact_pii(df, train_tagger(training_df)), "text") == [
        ("with [BADGE] in 1999 only",)
    ]


def test_handles_empty_tables(spark, tagger):
    assert find_pii(documents(spark, []), tagger).collect() == []
    untrained_tagger = train_tagger(generate_synthetic_examples(spark, count=0))
    redacted = redact_pii(
        documents(spark, [(1, "Dr. Quill, a@b.org")]), untrained_tagger
    )
    assert rows(redacted, "text") == [("Dr. Quill, [EMAIL]",)]
