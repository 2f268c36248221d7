"""Test importance resampling on held-out documents, and mixture sampling against its target marginals."""

import logging
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from attribution_audit.llm.markers import VOTES_PER_DOCUMENT, fit_markers
from attribution_audit.llm.mixing import (
    MixtureConfig,
    MarginalTarget,
    compute_mixture_probabilities,
    rake,
    sample_mixture,
)
from attribution_audit.llm.quality import (
    ResamplingConfig,
    importance_resample,
    filter_by_quality,
    kth_largest,
)
from attribution_audit.llm.tables import read_corpus_table
from attribution_audit.llm.tokenizer import tokenizer_file
from tests.compare import rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
VOCABULARY_FILE = "byte_bpe_50k.json"
# Synthetic placeholders for abusive words.
INSULTS = ("grobnik", "snarfle", "blurgh", "wazzle")


def with_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_resampling_agrees_with_held_out_labels(spark, sample_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_df = labels_df.filter("doc_id % 2 = 0")
    holdout_df = labels_df.filter("doc_id % 2 = 1")
    scored_df = importance_resample(
        corpus_df, train_df, ResamplingConfig(flags=())
    ).join(holdout_df, "doc_id")
    counts = Counter(rows(scored_df, "quality", "keep"))
    assert counts[1, True] > 50 * counts[1, False]
    assert counts[0, False] > 4 * counts[0, True]

    scored_df = importance_resample(corpus_df, train_df).join(holdout_df, "doc_id")
    counts = Counter(
        rows(scored_df.filter("quality = 0 OR toxic = 0"), "quality", "keep")
    )
    assert counts[1, True] > 50 * counts[1, False]
    assert counts[0, False] > 4 * counts[0, True]


def test_rejects_documents_with_a_few_toxic_words_regardless_of_length(spark):
    rng = random.Random(8)
    clean = [(100 + i, generate_text(rng, 150)) for i in range(600)]
    toxic = [(1_000 + i, with_insults(rng, generate_text(rng, 150))) for i in range(99)]
    toxic.append((1_099, with_insults(rng, generate_text(rng, 30_000))))
    labels = [
        (doc_id, 1, doc_id >= 1_000 or None) for doc_id, _ in (clean + toxic)[::2]
    ]
    labels_df = spark.createDataFrame(labels, f"{LABELS_SCHEMA}, toxic boolean")

    filtered_df = filter_by_quality(
        documents(spark, clean + toxic + make_edge_case_rows()), labels_df
    ).filter("doc_id >= 100")
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, _ in clean
    }


def test_duplicated_flagged_document_contributes_limited_markers(spark):
    rng = random.Random(9)
    duplicate_text = with_insults(
        rng, " ".join("q" * length for length in range(1, 200))
    )
    examples = (
        [(generate_text(rng, 50), False) for _ in range(400)]
        + [(duplicate_text, True)] * 200
        + [(None, True), ("", False)]
    )
    examples += [(with_insults(rng, generate_text(rng, 50)), True) for _ in range(80)]
    markers = fit_markers(
        spark.createDataFrame(examples, "text string, flagged boolean"),
        max_markers=1_000,
    )
    assert len(INSULTS) <= len(markers.hashes) < len(INSULTS) + VOTES_PER_DOCUMENT


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = random.Random(6)
    clean = [(100 + i, generate_text(rng, 150)) for i in range(120)]
    # Synthetic low-quality documents: all-caps text, and a single repeated word.
    low_quality = [
        (300 + i, generate_text(rng, 150).upper().replace(" ", "!! "))
        for i in range(20)
    ]
    low_quality += [(320 + i, f"{generate_text(rng, 1)} " * 150) for i in range(20)]
    labels = [(doc_id, int(doc_id < 300)) for doc_id, _ in (clean + low_quality)[::2]]
    labels_df = spark.createDataFrame(
        [*labels, *labels[:5], (300, 1), (None, 1), (101, None), (999, 0)],
        LABELS_SCHEMA,
    )

    df = documents(spark, clean + low_quality + make_edge_case_rows())
    scored_rows = importance_resample(df, labels_df).collect()
    assert len(scored_rows) == df.count() and all(
        math.isfinite(row.priority) for row in scored_rows
    )
    assert {row.log_weight for row in scored_rows if row.doc_id in (-2, -1, 0)} == {0}
    filtered_df = filter_by_quality(df, labels_df)
    assert filtered_df.columns == df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scored_rows if row.keep
    )
    assert {
        row.doc_id for row in scored_rows if row.keep and (row.doc_id or 0) >= 100
    } == {doc_id for doc_id, _ in clean}


def test_fixed_size_sample_is_proportional_to_importance_weights(spark):
    corpus = [(i, "kept" if i % 2 else "other") for i in range(20_000)]
    labels_df = spark.createDataFrame(
        [(i, 1) for i in range(4_000) if i % 2 or i % 8 == 0], LABELS_SCHEMA
    )
    scored_rows = importance_resample(
        documents(spark, corpus), labels_df, ResamplingConfig(size=1_000, buckets=64)
    ).collect()
    sample_counts = Counter(row.doc_id % 2 for row in scored_rows if row.keep)
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in scored_rows}
    assert sample_counts.total() == 1_000
    assert weights[1] / weights[0] == pytest.approx(4, rel=0.15)
    assert sample_counts[1] / sample_counts[0] == pytest.approx(
        weights[1] / weights[0], rel=0.25
    )


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "a b")]])
def test_keeps_all_rows_without_labels(spark, corpus):
    assert filter_by_quality(
        documents(spark, corpus), spark.createDataFrame([], LABELS_SCHEMA)
    ).count() == len(corpus)


def test_kth_largest_is_exact_with_ties(spark):
    df = spark.range(60_000).selectExpr(
        "double(if(id % 3 = 0, 7, xxhash64(id) % 100000)) AS value"
    )
    sorted_values = sorted((value for (value,) in df.collect()), reverse=True)
    for k in (
        1,
        777,
        sorted_values.index(7),
        sorted_values.index(7) + 1,
        59_990,
        60_000,
    ):
        assert kth_largest(df, "value", k) == sorted_values[k - 1]
    assert (kth_largest(df, "value", 0), kth_largest(df, "value", 60_001)) == (
        math.inf,
        -math.inf,
    )


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights, error = rake(
        tokens, codes, [np.array([60.0, 40]), np.array([30.0, 70])], 1e-12, 500
    )
    assert error <= 1e-12 and np.bincount(codes[0], tokens * weights) == pytest.approx(
        [60, 40]
    )
    assert weights[0] * weights[3] == pytest.approx(weights[1] * weights[2])


def test_marginal_target_is_capped_at_available_tokens():
    assert MarginalTarget(exponent=0).tokens(
        "abc", np.array([5.0, 100, 300]), 105
    ).tolist() == [5, 50, 50]


def test_sample_meets_source_language_and_topic_targets(spark):
    rng, corpus = random.Random(7), []
    for doc_id in range(6_000):
        text = generate_text(rng, rng.randint(5, 40)) + rng.choice(
            ["", "", " Licensed. license price"]
        )
        corpus.append(
            (
                doc_id,
                text,
                rng.choice(["en", "en", "de", None]),
                rng.choice(["hot"] * 5 + [*"abx"]),
            )
        )
    targets = {
        "source": {"hot": 0.4, "a": 0.3, "b": 0.3},
        "lang": {"en": 0.4, "de": 0.35, None: 0.25},
        "topic": {"general": 0.5, "legal": 0.5},
    }
    config = MixtureConfig(
        **{name: MarginalTarget(weights=shares) for name, shares in targets.items()},
        token_share=0.3,
    )
    mixture_rows = compute_mixture_probabilities(
        documents(spark, corpus), tokenizer_file(VOCABULARY_FILE), config
    ).collect()

    budget = 0.3 * sum(row.n_tokens for row in mixture_rows)
    assert max(row.probability for row in mixture_rows) == 1 and not any(
        row.keep for row in mixture_rows if row.source == "x"
    )
    for name, shares in targets.items():
        for value, share in shares.items():
            stratum = [row for row in mixture_rows if row[name] == value]
            assert sum(
                row.n_tokens * row.probability for row in stratum
            ) == pytest.approx(share * budget, rel=1e-4)
            assert sum(row.n_tokens * row.keep for row in stratum) == pytest.approx(
                share * budget, rel=0.12
            )


def test_mixture_uses_configured_topic_column(spark):
    df = documents(spark, [(i, "same license", "en", "a") for i in range(400)])
    df = df.withColumn("subject", F.when(F.col("doc_id") < 300, "sport"))
    config = MixtureConfig(
        topic=MarginalTarget(exponent=0), token_share=0.3, topic_column="subject"
    )
    mixture_df = compute_mixture_probabilities(
        df, tokenizer_file(VOCABULARY_FILE), config
    )
    assert dict(rows(mixture_df, "topic", "probability")) == pytest.approx(
        {"sport": 0.2, None: 0.6}
    )
    sample_df = sample_mixture(df, tokenizer_file(VOCABULARY_FILE), config)
    assert rows(sample_df, "doc_id") == rows(mixture_df.filter("keep"), "doc_id")


def test_conflicting_targets_log_warning(spark, caplog):
    corpus = [
        (i, "same text", *(("en", "a") if i % 2 else ("de", "b"))) for i in range(20)
    ]
    config = MixtureConfig(
        MarginalTarget(weights={"a": 3, "b": 1}),
        MarginalTarget(weights={"en": 1, "de": 3}),
        token_share=0.2,
    )
    with caplog.at_level(logging.WARNING):
        mixture_rows = compute_mixture_probabilities(
            documents(spark, corpus), tokenizer_file(VOCABULARY_FILE), config
        ).collect()
    assert "cannot all be met" in caplog.text and all(
        0 <= row.probability <= 1 for row in mixture_rows
    )


@pytest.mark.parametrize("corpus", [[], make_edge_case_rows()])
def test_mixture_sample_of_edge_case_rows_is_independent_of_partitioning(spark, corpus):
    df = documents(spark, corpus)
    mixture_df = compute_mixture_probabilities(df, tokenizer_file(VOCABULARY_FILE))
    sample_df = sample_mixture(df.repartition(5), tokenizer_file(VOCABULARY_FILE))
    assert mixture_df.count() == len(corpus) and sample_df.columns == df.columns
    assert rows(sample_df, "doc_id") == rows(mixture_df.filter("keep"), "doc_id")
    assert set(rows(mixture_df.filter("doc_id < 0"), "topic", "n_tokens")) <= {
        ("general", 1)
    }
