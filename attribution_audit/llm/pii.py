"""Detect and redact PII using regex patterns, plus a trained tagger for cases the patterns miss."""

from bisect import bisect_right
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows, lengths_to_offsets
from attribution_audit.llm.documents import map_texts
from attribution_audit.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from attribution_audit.llm.pii_tagger import PiiTagger

_SLICE_BYTES = 1 << 18
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
    )
)
_SPANS_DDL = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def _detect_spans(tagger: PiiTagger, texts: ByteRows) -> list[list[tuple[Span, bool]]]:
    """Return sorted ``(span, by_pattern)`` pairs for each text, with offsets in bytes."""
    tagger_spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    kinds, starts, ends = tagger.spans(texts)
    for row, kind, start, end in zip(
        texts.rows_at(starts), kinds, starts, ends, strict=True
    ):
        tagger_spans_by_row[row].append(
            Span(
                tagger.kinds[kind], start - texts.offsets[row], end - texts.offsets[row]
            )
        )

    # Prefilter before regex matching: every pattern requires a digit or "@", and most texts have neither.
    trigger_offsets = np.flatnonzero(
        (texts.data >= ord("0")) & (texts.data <= ord("9")) | (texts.data == ord("@"))
    )
    has_trigger = np.diff(np.searchsorted(trigger_offsets, texts.offsets)) > 0
    kind_order = [*PATTERN_KINDS, *tagger.kinds]
    spans_by_row = []
    for row, tagger_spans in enumerate(tagger_spans_by_row):
        pattern_spans = (
            sorted(find_pattern_spans(texts.row(row)), key=lambda span: span.start)
            if has_trigger[row]
            else []
        )
        pattern_starts, max_ends = [span.start for span in pattern_spans], [
            0,
            *accumulate((span.end for span in pattern_spans), max),
        ]
        spans = [(span, True) for span in pattern_spans]
        spans += [
            (span, False)
            for span in tagger_spans
            if span.end > max_ends[bisect_right(pattern_starts, span.start)]
        ]
        spans_by_row.append(
            sorted(
                spans,
                key=lambda entry: (entry[0].start, kind_order.index(entry[0].kind)),
            )
        )
    return spans_by_row


def _list_spans(tagger: PiiTagger, texts: ByteRows) -> pa.Array:
    spans_by_row = []
    for row, spans in enumerate(_detect_spans(tagger, texts)):
        text = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
        char_offsets = lengths_to_offsets(text & 0xC0 != 0x80) if spans else None
        spans_by_row.append(
            [
                (kind, char_offsets[start], char_offsets[end], by_pattern)
                for (kind, start, end), by_pattern in spans
            ]
        )
    return pa.array(spans_by_row, _SPANS_ARROW_TYPE)


def _redact_spans(tagger: PiiTagger, texts: ByteRows) -> pa.Array:
    """Return the redacted texts, with null where no PII was detected."""
    redacted = []
    for row, spans in enumerate(_detect_spans(tagger, texts)):
        text, segments, cursor = texts.row(row), [], 0
        for (kind, start, end), _ in spans:
            if start >= cursor:
                segments += [text[cursor:start], f"[{kind.upper()}]".encode()]
            cursor = max(cursor, end)
        redacted.append(b"".join([*segments, text[cursor:]]) if spans else None)
    return pa.array(redacted, pa.binary())


def find_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``.

    Includes every span from ``find_pattern_spans``, plus any tagger spans not contained in a pattern
    span. Spans are sorted by start offset, then by kind in ``PATTERN_KINDS`` order.

    Each row is processed independently and in full, without a shuffle, so null ids, duplicate ids and
    duplicate rows do not affect detection. A null or empty text has no spans, and empty input returns
    no rows. Other columns are ignored.
    """
    spans = map_texts(
        F.col("text"), partial(_list_spans, tagger), _SPANS_DDL, _SLICE_BYTES
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Null texts stay null. If an ``n_chars`` column
    exists, it is recomputed for redacted rows.
    """
    redacted_text = map_texts(
        F.col("text"), partial(_redact_spans, tagger), "binary", _SLICE_BYTES
    ).cast("string")
    updates = {"text": F.coalesce(redacted_text, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted_text).cast(documents.schema["n_chars"].dataType),
            "n_chars",
        )
    return documents.withColumns(updates)
