"""Quality filtering by importance resampling (DSIR; Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: a target model on documents
labelled as high quality, and a raw model on the whole corpus. A document's importance weight is its
likelihood ratio under the two. Adding Gumbel noise to the log weights and taking the top ``k`` samples
``k`` documents without replacement in proportion to those weights.

Flagged documents (for example, toxic ones) are excluded from the target. They get a second raw-text
model, in ``markers``, and each document is scored against whichever of the two raw models fits it better.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows, changes, hash_uint64
from attribution_audit.llm.documents import (
    SLICE_BYTES,
    select_keyed_texts,
    map_texts,
    row_key,
    deterministic_uniform,
)
from attribution_audit.llm.markers import Markers, fit_markers
from attribution_audit.llm.tables import hash_sample, stored
from attribution_audit.llm.words import Words, hashed_words

_QUANTILE_ERROR = 1e-4
# A bucket's target count is treated as noise within this many standard deviations of its expected value.
_NOISE_STD_DEVS = 3
# Gumbel noise pushes fewer than 0.1% of neutral documents (log weight 0) below this priority.
_NEUTRAL_PRIORITY = -2.0


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for model fitting and sampling.

    ``size`` is the number of documents to sample. If None, it is calibrated on the labelled documents
    held out of the target model, with a false rejection costing ``loss_ratio`` times as much as a false
    acceptance. The calibrated size is always large enough to retain neutral documents.
    ``flags`` names the label columns that exclude a document from the target.

    At most ``max_labels`` labelled ids are used, sampled by hash. Only those ids, the ``buckets`` weights
    and ``max_markers`` words are ever collected or broadcast. The raw model is fitted on every row.
    """

    size: int | None = None
    buckets: int = 1 << 14
    max_labels: int = 200_000
    held_out_share: float = 0.25
    loss_ratio: float = 10.0
    seed: str = "quality"
    flags: tuple[str, ...] = ("toxic",)
    max_markers: int = 1 << 16


def hashed_ngrams(words: Words, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    rows, unigrams = words
    # Hash a bigram by the difference of its word hashes, so all repeated-word bigrams ("the the") share a bucket
    # instead of each being too rare to learn.
    has_previous = ~changes(rows)
    bigrams = (unigrams - np.roll(unigrams, 1))[has_previous]
    high_bits = hash_uint64(np.concatenate([unigrams, bigrams])) >> np.uint64(32)
    return (
        np.concatenate([rows, rows[has_previous]]),
        high_bits.view(np.int64) * num_buckets >> 32,
    )


def _sample_labels(labels: DataFrame, settings: ResamplingConfig) -> DataFrame:
    """Sample labels aggregated by ``doc_id``: ``good`` (all labels), ``flagged`` (any label) and ``in_target``."""
    flags = F.array(
        F.lit(0),
        *(F.col(name).cast("int") for name in settings.flags if name in labels.columns),
    )
    normalized = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "quality",
        F.array_max(flags).alias("flag"),
    )
    is_good = F.min("quality") > 0
    is_flagged = F.max("flag") > 0
    doc_labels = (
        normalized.dropna()
        .groupBy("doc_id")
        .agg(is_good.alias("good"), is_flagged.alias("flagged"))
    )
    is_held_out = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), 1000)
        < 1000 * settings.held_out_share
    )
    sample = hash_sample(doc_labels, settings.max_labels, "doc_id")
    return stored(
        sample.withColumn(
            "in_target", F.col("good") & ~F.col("flagged") & ~is_held_out
        ),
        "labels",
    )


def _fit_log_ratios(
    texts: DataFrame, labels: DataFrame, num_buckets: int
) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            in_target = (
                batch["in_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            for row_slice, chunk in ByteRows.of(batch["text"]).slices(SLICE_BYTES):
                rows, ngrams = hashed_ngrams(hashed_words(chunk), num_buckets)
                raw += np.bincount(ngrams, minlength=num_buckets)
                target += np.bincount(
                    ngrams[in_target[row_slice][rows]], minlength=num_buckets
                )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(raw),
                "raw": raw[raw > 0],
                "target": target[raw > 0],
            }
        )

    labelled_texts = texts.join(F.broadcast(labels), "doc_id", "left").select(
        "text", "in_target"
    )
    counts = (
        labelled_texts.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    bucket, raw, target = (column.to_numpy() for column in counts.toArrow().columns)

    # A small label set gives noisy weights, so shrink the target counts towards the raw model (James-Stein
    # shrinkage). Smoothing towards the same model then keeps the log ratio of an unseen n-gram finite.
    raw_prob = raw / raw.sum()
    expected = raw_prob * target.sum()
    residual = target - expected
    target = expected + residual * np.maximum(
        1 - _NOISE_STD_DEVS**2 * expected / np.maximum(residual**2, 1e-12), 0
    )
    ratios = np.zeros(num_buckets)
    ratios[bucket] = np.log(
        (target / raw_prob + num_buckets) / (target.sum() + num_buckets)
    )
    return ratios


def _compute_log_weights(
    ratios: np.ndarray, markers: Markers, texts: ByteRows
) -> pa.Array:
    words = hashed_words(texts)
    rows, ngrams = hashed_ngrams(words, len(ratios))
    score_vs_raw = np.bincount(rows, ratios[ngrams], len(texts))
    score_vs_flagged = -markers.evidence(words, len(texts))
    return pa.array(
        np.where(
            score_vs_flagged < 0,
            np.minimum(score_vs_raw, score_vs_flagged),
            score_vs_raw,
        ),
        pa.float64(),
    )


def _calibrate_sample_size(
    scored: DataFrame, labels: DataFrame, loss_ratio: float
) -> int:
    """Count the documents above the lowest-cost threshold on the held-out labels, or all if there are no such labels."""
    held_out = scored.join(F.broadcast(labels.filter("NOT in_target")), "doc_id")
    by_id = held_out.groupBy("doc_id", F.expr("good AND NOT flagged AS clean"))
    table = by_id.agg(F.min("priority").alias("priority")).toArrow().sort_by("priority")
    priority = table["priority"].to_numpy()
    is_clean = table["clean"].to_numpy()
    cost = np.concatenate([[0], np.cumsum(np.where(is_clean, loss_ratio, -1))])
    num_rejected = cost.argmin() if is_clean.any() else 0
    # Unlabelled documents fall on both sides of the last rejected one, so put the threshold midway to the next.
    threshold = (
        priority[num_rejected - 1 : num_rejected + 1].mean()
        if num_rejected
        else -math.inf
    )
    # Cap the threshold: bad documents that the models miss score like short clean ones and must not raise it that far.
    return scored.filter(
        F.col("priority") > min(float(threshold), _NEUTRAL_PRIORITY)
    ).count()


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest value without sorting, by repeatedly narrowing between two quantiles."""
    value, count = F.col(column), df.count()
    if not 0 < k <= count:
        return math.inf if k <= 0 else -math.inf
    while True:
        probabilities = np.clip(
            1 - (k - 0.5) / count + 2 * _QUANTILE_ERROR * np.array([-1, 1]), 0, 1
        )
        low, high = df.approxQuantile(column, probabilities.tolist(), _QUANTILE_ERROR)
        range_filters = [
            value > high,
            value == high,
            (value < high) & (value > low),
            (value < high) & (value == low),
        ]
        range_filters.append(value < low)
        range_counts = df.select(*map(F.count_if, range_filters)).first()
        range_index = int(np.searchsorted(np.cumsum(range_counts), k))
        if range_index in (1, 3):
            return high if range_index == 1 else low
        df = df.filter(range_filters[range_index])
        count = range_counts[range_index]
        k = k - sum(range_counts[:range_index])


class _ResamplingResult:
    """Holds the fitted weights, the ``scored`` rows and the priority ``threshold`` for selection."""

    def __init__(
        self, documents: DataFrame, labels: DataFrame, settings: ResamplingConfig
    ) -> None:
        texts = select_keyed_texts(documents)
        label_sample = _sample_labels(labels, settings)
        self._seed = settings.seed
        self._ratios = _fit_log_ratios(texts, label_sample, settings.buckets)
        examples = texts.join(
            F.broadcast(label_sample.filter("in_target OR good AND flagged")), "doc_id"
        )
        self._markers = fit_markers(examples, settings.max_markers)
        weighted = texts.select(
            "doc_id", self.log_weight().alias("log_weight"), "row_key"
        )
        priority = F.col("log_weight") + self.noise(F.col("row_key"))
        self.scored = stored(
            weighted.withColumn("priority", priority).drop("row_key"), "importance"
        )
        size = (
            _calibrate_sample_size(self.scored, label_sample, settings.loss_ratio)
            if settings.size is None
            else settings.size
        )
        self.threshold = kth_largest(self.scored, "priority", size)

    def log_weight(self) -> Column:
        return map_texts(
            F.col("text"),
            partial(_compute_log_weights, self._ratios, self._markers),
            "double",
        )

    def noise(self, key: Column) -> Column:
        """Return standard Gumbel noise, deterministic for a given seed and ``key``."""
        return -F.log(-F.log(deterministic_uniform(self._seed, key)))


def importance_resample(
    documents: DataFrame,
    labels: DataFrame,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return each row's ``log_weight``, ``priority`` (log weight plus Gumbel noise) and ``keep`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for poor). Labels with a null in either are
    skipped, and an id with conflicting labels counts as poor. If no document is labelled good, all rows
    are kept unless a size is given. A 1 in any of ``settings.flags`` marks an example of content to
    reject regardless of quality; a null or missing flag counts as 0.

    Texts are never truncated, and a null or empty text has log weight 0. The noise is a hash of id and
    text, so rows with the same id and text tie; all ties at the threshold are kept. Rows with a null id
    are scored normally. Empty input returns no rows. Other columns are ignored.
    """
    result = _ResamplingResult(documents, labels, settings)
    return result.scored.withColumn("keep", F.col("priority") >= result.threshold)


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows selected by ``importance_resample``, with all their columns.

    Rows are rescored in place, which is cheaper than shuffling their texts to join them with the scores.
    """
    result = _ResamplingResult(documents, labels, settings)
    return documents.filter(
        result.log_weight() + result.noise(row_key(documents)) >= result.threshold
    )
