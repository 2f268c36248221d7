"""PII tagging with a conditional random field (CRF) over token shape features.

A token's shape encodes its punctuation character, digit count or casing, and whether it is directly
adjacent to its neighbours. A few cue words have dedicated shapes. Only shapes seen inside a labelled
span during training are taggable; all other tokens are always labelled as outside, and split
each line into short sequences that are decoded independently.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows, changes, sliding_uint64
from attribution_audit.llm.crf import OUTSIDE_LABEL, LinearChainCrf, train_crf
from attribution_audit.llm.tables import hash_sample
from attribution_audit.llm.words import (
    BYTE_CLASS,
    DIGIT,
    PREFIX_BYTE_MASKS,
    LETTER,
    Tokens,
    split_tokens,
)

MAX_EXAMPLES = 5_000

# Each group shares one shape, matched case-insensitively: titles, spelt-out address parts, and number labels.
CUE_WORDS = (
    (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "madame",
        "monsieur",
        "mme",
        "sr",
        "sra",
    ),
    ("at",),
    ("dot",),
    ("com", "org", "net", "edu"),
    ("tel", "phone", "call", "mobile", "fax", "telefon"),
    ("order", "invoice", "isbn", "version", "serial", "tracking", "build"),
)

_LOWER, _CAPITALISED, _UPPER, _INITIAL = range(128, 132)
_DIGITS, _MOST_DIGITS = 132, 20
_OVER_255 = _DIGITS + _MOST_DIGITS + 1
_FIRST_CUE = _OVER_255 + 1
_NUM_SHAPES = 4 * (_FIRST_CUE + len(CUE_WORDS))
_CASE_BITS = np.uint64(0x2020202020202020)
_CUE_CODES, _CUE_FORMS = np.array(
    sorted(
        (int.from_bytes(word.encode().ljust(8), "little"), _FIRST_CUE + group)
        for group, words in enumerate(CUE_WORDS)
        for word in words
    ),
    np.uint64,
).T

# Each template combines the shapes at these relative token offsets and hashes them into its own feature table.
_FEATURE_TEMPLATES = (
    (-3,),
    (-2,),
    (-1,),
    (0,),
    (1,),
    (2,),
    (3,),
    (-2, -1),
    (-1, 0),
    (0, 1),
    (1, 2),
    (-2, 0),
    (0, 2),
)
_CONTEXT_TOKENS = 3
_FEATURE_TABLE_SIZE = 8191


def _compute_token_shapes(texts: ByteRows, tokens: Tokens) -> np.ndarray:
    starts, ends = tokens
    lengths = ends - starts
    first_bytes = texts.data[starts]
    prefixes = (
        sliding_uint64(texts.data)[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    base_shapes = np.where(
        BYTE_CLASS[first_bytes] == LETTER, _LOWER, first_bytes
    ).astype(np.int64)

    capitalised_indices = np.flatnonzero(
        (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    )
    is_uppercase = texts.data[ends[capitalised_indices] - 1] <= ord("Z")
    base_shapes[capitalised_indices] = np.select(
        [lengths[capitalised_indices] == 1, is_uppercase],
        [_INITIAL, _UPPER],
        _CAPITALISED,
    )

    numeric_indices = np.flatnonzero(BYTE_CLASS[first_bytes] == DIGIT)
    is_over_255 = (lengths[numeric_indices] == 3) & (
        prefixes[numeric_indices].byteswap() >> 40 > int.from_bytes(b"255", "big")
    )
    base_shapes[numeric_indices] = np.where(
        is_over_255,
        _OVER_255,
        _DIGITS + np.minimum(lengths[numeric_indices], _MOST_DIGITS),
    )

    lowercased = prefixes | _CASE_BITS
    lookup_positions = np.searchsorted(_CUE_CODES[:-1], lowercased)
    cue_indices = np.flatnonzero(_CUE_CODES[lookup_positions] == lowercased)
    base_shapes[cue_indices] = _CUE_FORMS[lookup_positions[cue_indices]]

    is_adjacent = np.zeros(len(starts) + 1, bool)
    is_adjacent[1:-1] = starts[1:] == ends[:-1]
    is_adjacent[np.searchsorted(starts, texts.offsets)] = False
    return 4 * base_shapes + 2 * is_adjacent[:-1] + is_adjacent[1:]


def _extract_sequence_features(
    texts: ByteRows, tokens: Tokens, shapes: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature ids of the candidate tokens and the lengths of their contiguous runs within each line."""
    line_starts = np.concatenate(
        [texts.offsets, np.flatnonzero(texts.data == ord("\n"))]
    )
    is_line_start = np.zeros(len(shapes) + 1, bool)
    is_line_start[np.searchsorted(tokens.starts, line_starts)] = True
    # Zero-pad between lines so that context windows never cross a line or text boundary.
    positions = np.arange(len(shapes) + 1) + _CONTEXT_TOKENS * np.cumsum(is_line_start)
    padded_shapes = np.zeros(positions[-1], np.int32)
    padded_shapes[positions[:-1]] = shapes

    positions = positions[candidates]
    context = {
        offset: padded_shapes[positions + offset]
        for offset in range(-_CONTEXT_TOKENS, _CONTEXT_TOKENS + 1)
    }
    feature_keys = (
        sum(context[offset] * _NUM_SHAPES**i for i, offset in enumerate(template))
        for template in _FEATURE_TEMPLATES
    )
    features = np.array(
        [
            table * _FEATURE_TABLE_SIZE + key % _FEATURE_TABLE_SIZE
            for table, key in enumerate(feature_keys)
        ]
    )
    return features, np.diff(
        np.flatnonzero(changes(positions - np.arange(len(positions)))),
        append=len(positions),
    )


def _begin_label(kind: int) -> int:
    """Return the BIO begin label for ``kind``. The matching inside label is the next integer."""
    return 1 + 2 * kind


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger. Model size depends on the feature tables and the number of ``kinds``."""

    kinds: tuple[str, ...]
    taggable: np.ndarray
    field: LinearChainCrf

    def spans(self, texts: ByteRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each predicted span's index into ``kinds`` and its start and end offsets in ``texts.data``."""
        tokens = split_tokens(texts)
        shapes = _compute_token_shapes(texts, tokens)
        candidates = np.flatnonzero(self.taggable[shapes])
        features, lengths = _extract_sequence_features(
            texts, tokens, shapes, candidates
        )
        labels = self.field.decode(features, lengths)

        kinds = (labels - 1) // 2
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        is_boundary = changes(sequence_ids, kinds) | (labels == _begin_label(kinds))
        is_span_start = is_boundary & (labels != OUTSIDE_LABEL)
        is_span_end = np.roll(is_boundary, -1) & (labels != OUTSIDE_LABEL)
        return (
            kinds[is_span_start],
            tokens.starts[candidates[is_span_start]],
            tokens.ends[candidates[is_span_end]],
        )


def train_tagger(
    labelled_examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> PiiTagger:
    """Train the tagger on up to ``max_examples`` rows of ``labelled_examples``, sampled by content hash.

    Each row has a sentence or short passage in ``text``, and ``spans`` with ``kind``, ``start`` and ``end``
    in code points. Null texts and incomplete spans are skipped. A model trained without spans tags nothing.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: F.concat(span["kind"], span["start"], span["end"]).isNotNull(),
    )
    examples = labelled_examples.filter(F.col("text").isNotNull()).select(
        "text", F.coalesce(valid_spans, F.array()).alias("spans")
    )
    rows = hash_sample(examples, max_examples, "text", "spans").collect()
    kinds = tuple(sorted({span.kind for row in rows for span in row.spans}))
    if not all(re.fullmatch(r"\w+", kind) for kind in kinds):
        raise ValueError(f"kinds must be single words, not {kinds}")

    texts = ByteRows.of(pa.array([row.text for row in rows], pa.string()))
    tokens = split_tokens(texts)
    labels = np.full(len(tokens.starts), OUTSIDE_LABEL)
    for row_offset, (text, spans) in zip(texts.offsets, rows):
        for span in spans:
            byte_offsets = [
                row_offset + len(text[:char_offset].encode())
                for char_offset in (span.start, span.end)
            ]
            span_labels = labels[slice(*np.searchsorted(tokens.starts, byte_offsets))]
            span_labels[:] = _begin_label(kinds.index(span.kind)) + (
                np.arange(len(span_labels)) > 0
            )

    shapes = _compute_token_shapes(texts, tokens)
    taggable = np.bincount(shapes[labels != OUTSIDE_LABEL], minlength=_NUM_SHAPES) > 0
    candidates = np.flatnonzero(taggable[shapes])
    features, lengths = _extract_sequence_features(texts, tokens, shapes, candidates)
    crf = train_crf(
        features,
        lengths,
        labels[candidates],
        len(_FEATURE_TEMPLATES) * _FEATURE_TABLE_SIZE,
        _begin_label(len(kinds)),
    )
    return PiiTagger(kinds, taggable, crf)
