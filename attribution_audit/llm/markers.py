"""Marker-word model of flagged (e.g. toxic) text, used as a penalty in importance resampling.

A flagged document differs from a clean one in only a few words, whose signal is diluted in a sum over
all n-grams. Flagged text is therefore modelled as target text with marker words inserted. All other terms
cancel in the likelihood ratio, leaving one term for each marker the text contains.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows
from attribution_audit.llm.documents import SLICE_BYTES
from attribution_audit.llm.words import Words, hashed_words

# Minimum ratio of a marker's relative document frequency in flagged text to that in target text.
MIN_RATIO = 20.0
# Significance threshold for the difference between the two frequencies.
MAX_P_VALUE = 1e-5
# Cap the votes per flagged document so that duplicates cannot turn all of its rare words into markers.
VOTES_PER_DOCUMENT = 3


class Markers(NamedTuple):
    """Marker word ``hashes`` in ascending order, with their flagged-to-target log-likelihood ratios."""

    hashes: np.ndarray = np.empty(0, np.uint64)
    log_ratios: np.ndarray = np.empty(0)

    def found_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and marker index of each match, deduplicated per row and sorted by row."""
        is_marker = np.isin(words.hashes, self.hashes)
        rows, hashes = Words(words.rows[is_marker], words.hashes[is_marker]).distinct()
        return rows, np.searchsorted(self.hashes, hashes)

    def evidence(self, words: Words, n_rows: int) -> np.ndarray:
        """Return each row's flagged-to-target log-likelihood ratio, or zero if it has no markers."""
        rows, marker_indices = self.found_in(words)
        return np.bincount(rows, self.log_ratios[marker_indices], n_rows)


def fit_markers(examples: DataFrame, max_markers: int) -> Markers:
    """Select up to ``max_markers`` words that distinguish the ``text`` of ``flagged`` rows from the rest.

    Returns no markers if either class is missing or too small for any word to be statistically significant.
    """
    n_flagged, n_target = examples.select(
        F.count_if("flagged"), F.count_if(~F.col("flagged"))
    ).first()
    if not n_flagged or not n_target:
        return Markers()
    table = _find_candidates(examples, n_flagged, n_target).limit(max_markers).toArrow()
    hashes, log_ratios, significance = (column.to_numpy() for column in table.columns)
    order = np.argsort(hashes.view(np.uint64))
    candidates = Markers(hashes.view(np.uint64)[order], log_ratios[order])
    selected = _select_by_votes(
        examples.filter("flagged"), candidates, significance[order]
    )
    return Markers(candidates.hashes[selected], candidates.log_ratios[selected])


def _find_candidates(examples: DataFrame, n_flagged: int, n_target: int) -> DataFrame:
    """Return each candidate ``word`` and its ``log_ratio``, sorted by descending significance (``surprise``)."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_flagged = batch["flagged"].to_numpy(zero_copy_only=False)
            for row_slice, texts in ByteRows.of(batch["text"]).slices(SLICE_BYTES):
                rows, hashes = hashed_words(texts).distinct()
                words, word_indices, doc_counts = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                flagged_counts = np.bincount(
                    word_indices[is_flagged[row_slice][rows]], minlength=len(words)
                )
                yield pa.record_batch(
                    {
                        "word": words.view(np.int64),
                        "flagged": flagged_counts,
                        "target": doc_counts - flagged_counts,
                    }
                )

    partial_counts = examples.select("text", "flagged").mapInArrow(
        count_doc_frequencies, "word long, flagged long, target long"
    )
    totals = partial_counts.groupBy("word").agg(
        F.sum("flagged").alias("flagged"), F.sum("target").alias("target")
    )
    flagged = F.col("flagged")
    target = F.col("target")
    ratio = flagged / n_flagged / ((target + 0.5) / (n_target + 1))
    pooled_rate = (flagged + target) / (n_flagged + n_target)
    # By the Chernoff bound, the p-value of a word's flagged/target split is at most exp(-significance).
    significance = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (class_size * pooled_rate))
        for observed, class_size in ((flagged, n_flagged), (target, n_target))
    )
    candidates = totals.filter(
        (ratio >= MIN_RATIO) & (F.exp(-significance) <= MAX_P_VALUE)
    )
    scored = candidates.select(
        "word", F.log(ratio).alias("log_ratio"), significance.alias("surprise")
    )
    return scored.orderBy(F.desc("surprise"), "word")


def _select_by_votes(
    flagged_examples: DataFrame, candidates: Markers, significance: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of candidates that rank among the most significant in any flagged document."""

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in ByteRows.of(batch["text"]).slices(SLICE_BYTES):
                rows, marker_indices = candidates.found_in(hashed_words(texts))
                rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
                ranked_markers = marker_indices[
                    np.lexsort((-significance[marker_indices], rows))
                ]
                yield pa.record_batch(
                    {
                        "marker": np.unique(
                            ranked_markers[rank_in_row < VOTES_PER_DOCUMENT]
                        )
                    }
                )

    votes = flagged_examples.select("text").mapInArrow(emit_votes, "marker long")
    return np.sort(votes.distinct().toArrow()["marker"].to_numpy())
