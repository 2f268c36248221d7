"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A window is a substring of the minimum match length within one document. A single suffix array over all
windows would be many times the size of the corpus, so the array is built per bucket:

1. Each window is bucketed by its anchor q-gram. Bucket sizes are computed from hashes alone and
   singleton buckets are dropped, which rules out most of the corpus without shuffling any window.
2. The remaining windows are shuffled as excerpts: runs of windows that share an anchor. More frequent
   q-grams include more surrounding bytes in the bucket key, up to a whole window, and identical
   excerpts are deduplicated before and after the shuffle. This bounds skew so every bucket fits in a task.
3. Each task sorts the suffixes of its excerpts by bucket-pointer refinement. Equal windows are then
   adjacent, and all but the first occurrence are duplicates.

Hashes are only used to co-locate windows. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from attribution_audit.llm.anchors import find_anchors, qgram_length
from attribution_audit.llm.arrays import (
    ByteRows,
    changes,
    lengths_to_offsets,
    concat_ranges,
)
from attribution_audit.llm.documents import select_keyed_texts
from attribution_audit.llm.suffix_array import Q, shares_prefix, build_suffix_array
from attribution_audit.llm.tables import stored
from attribution_audit.operators.lookup import lookup_join

# Maps a q-gram frequency threshold to the maximum windows per excerpt for q-grams above that threshold.
EXCERPT_WIDTHS_BY_FREQUENCY = {256: 16, 4096: 4, 32768: 1}

_SLICE_BYTES = 4 << 20
_EXCERPTS_PER_BATCH = 1 << 16
_DOCUMENT_KEY = ["id_order", "text_hash"]
_SPAN_SCHEMA = pa.schema(
    {
        "id_order": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# An excerpt's bucket key is the ``n_shared`` bytes starting at ``shared_from``, which all its windows contain.
_EXCERPT_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("excerpt", pa.binary()),
        ("shared_from", pa.int32()),
        ("n_shared", pa.int32()),
    ]
)


def deduplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    widths_by_frequency: dict[int, int] = EXCERPT_WIDTHS_BY_FREQUENCY,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Substrings are matched on
    the original input, may overlap, and never cross documents. Each input row yields one row of ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``) and the ``kept`` bytes, which are binary
    because a span can split a character. ``widths_by_frequency`` affects partitioning, never the result.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last. Different texts
    with the same id are ordered by text hash. Rows with the same id and text count as one document: each
    gets the result that it would get alone. Empty input returns no rows. Other columns are ignored.
    """
    if min_bytes < Q:
        raise ValueError(f"min_bytes must be at least {Q}")
    texts = select_keyed_texts(documents).select("row_key.*", "doc_id", "text")
    shared_anchors = stored(
        _find_shared_anchors(texts, min_bytes, widths_by_frequency), "shared-anchors"
    )

    excerpts = texts.join(shared_anchors, _DOCUMENT_KEY).mapInArrow(
        partial(_extract_excerpts, min_bytes), from_arrow_schema(_EXCERPT_SCHEMA)
    )
    bucket_key = F.substring("excerpt", F.col("shared_from") + 1, F.col("n_shared"))
    bucket = F.when(F.col("excerpt").isNull(), F.xxhash64(*_DOCUMENT_KEY)).otherwise(
        F.xxhash64(bucket_key)
    )
    bucketed = excerpts.select(*_SPAN_SCHEMA.names, "excerpt", bucket.alias("bucket"))
    duplicate_spans = (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_search_buckets, min_bytes), from_arrow_schema(_SPAN_SCHEMA)
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )
    return texts.join(duplicate_spans, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, widths_by_frequency: dict[int, int]
) -> DataFrame:
    """Return, per document, the ``number`` and excerpt ``width`` of each anchor whose q-gram is not unique."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in ByteRows.of(batch["text"]).slices(_SLICE_BYTES):
                anchors = find_anchors(chunk, window)
                ordinals = concat_ranges(0, np.bincount(anchors.row)).astype(np.int32)
                keys = batch.select(_DOCUMENT_KEY)[row_slice].take(anchors.row)
                yield keys.append_column("number", pa.array(ordinals)).append_column(
                    "gram", pa.array(anchors.gram)
                )

    # Hashing the texts twice is cheaper than materializing their anchors.
    anchors = texts.mapInArrow(
        list_anchors, "id_order long, text_hash long, number int, gram long"
    )
    width = F.lit(window)
    for threshold, max_width in sorted(widths_by_frequency.items()):
        width = F.when(F.col("count") > threshold, max_width).otherwise(width)
    shared_qgrams = (
        anchors.groupBy("gram")
        .count()
        .where("count > 1")
        .select("gram", width.alias("width"))
    )
    anchor_set = F.collect_set(F.struct("number", "width")).alias("anchors")
    return (
        lookup_join(anchors, shared_qgrams, ["gram"])
        .groupBy(*_DOCUMENT_KEY)
        .agg(anchor_set)
    )


def _extract_excerpts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct excerpts of the shared anchors, and their duplicates' spans as rows with a null excerpt."""
    for batch in batches:
        for row_slice, texts in ByteRows.of(batch["text"]).slices(_SLICE_BYTES):
            for excerpts in _extract_batch_excerpts(batch[row_slice], texts, window):
                distinct, duplicate_spans = _deduplicate_excerpts(excerpts)
                yield distinct
                null_columns = [
                    pa.nulls(duplicate_spans.num_rows, dtype)
                    for dtype in _EXCERPT_SCHEMA.types[len(_SPAN_SCHEMA) :]
                ]
                yield pa.record_batch(
                    [*duplicate_spans.columns, *null_columns], schema=_EXCERPT_SCHEMA
                )


def _extract_batch_excerpts(
    batch: pa.RecordBatch, texts: ByteRows, window: int
) -> Iterator[pa.RecordBatch]:
    anchors = find_anchors(texts, window)
    shared_anchors = batch["anchors"].flatten()
    rows = np.repeat(np.arange(len(texts)), batch["anchors"].value_lengths().to_numpy())
    anchor_indices = (
        np.searchsorted(anchors.row, rows) + shared_anchors.field("number").to_numpy()
    )
    widths = shared_anchors.field("width").to_numpy()

    # A window starts up to ``lookback`` bytes before its anchor. These distances are binned by ``width``,
    # with one excerpt per bin.
    lookback = window - qgram_length(window)
    first_bin = (anchors.position - anchors.last)[anchor_indices] // widths
    counts = (
        (anchors.position - anchors.first)[anchor_indices] // widths - first_bin + 1
    )
    padded = sliding_window_view(
        np.pad(texts.data, (0, window + lookback)), window + lookback
    )

    chunk_starts = np.flatnonzero(changes(np.cumsum(counts) // _EXCERPTS_PER_BATCH))
    for chunk in np.split(np.arange(len(anchor_indices)), chunk_starts[1:]):
        anchor = np.repeat(anchor_indices[chunk], counts[chunk])
        width = np.repeat(widths[chunk], counts[chunk])
        min_distance = concat_ranges(first_bin[chunk], counts[chunk]) * width
        max_distance = np.minimum(min_distance + width - 1, lookback)
        position = anchors.position[anchor]
        row = anchors.row[anchor]
        start = np.maximum(anchors.first[anchor], position - max_distance)
        end = np.minimum(anchors.last[anchor], position - min_distance) + window
        content = padded[start][np.arange(window + lookback) < (end - start)[:, None]]
        columns = [
            *batch.select(_DOCUMENT_KEY).take(row).columns,
            start - texts.offsets[row],
            end - texts.offsets[row],
            ByteRows(content, lengths_to_offsets(end - start)).to_arrow(),
            position - min_distance - start,
            window - (max_distance - min_distance),
        ]
        yield pa.record_batch(columns, schema=_EXCERPT_SCHEMA)


def _span_columns(spans: pa.RecordBatch) -> list[np.ndarray]:
    return [spans[name].to_numpy() for name in _SPAN_SCHEMA.names]


def _merge_spans(
    id_order: np.ndarray, text_hash: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. The spans must be in corpus order and not nested."""
    is_run_start = changes(id_order, text_hash) | (start > np.roll(end, 1))
    return pa.record_batch(
        [
            id_order[is_run_start],
            text_hash[is_run_start],
            start[is_run_start],
            end[np.roll(is_run_start, -1)],
        ],
        schema=_SPAN_SCHEMA,
    )


def _deduplicate_excerpts(
    excerpts: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each excerpt, in corpus order, and the spans of the duplicates."""
    excerpts = excerpts.take(np.lexsort(_span_columns(excerpts)[::-1]))
    spans = _span_columns(excerpts)
    # Dictionary codes are assigned in order of appearance, so a new maximum marks a first occurrence.
    is_first = changes(
        np.maximum.accumulate(
            excerpts["excerpt"].dictionary_encode().indices.to_numpy()
        )
    )
    is_duplicate = ~is_first & changes(*spans)
    return excerpts.filter(is_first), _merge_spans(
        *(column[is_duplicate] for column in spans)
    )


def _search_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in excerpts sorted by bucket. Only the last bucket is buffered between batches."""
    pending = []
    for batch in batches:
        yield batch.filter(batch["excerpt"].is_null()).select(_SPAN_SCHEMA.names)
        distinct, duplicate_spans = _deduplicate_excerpts(
            pa.concat_batches([*pending, batch.drop_null()])
        )
        yield duplicate_spans
        in_last_bucket = distinct["bucket"].to_numpy() == batch["bucket"][-1].as_py()
        yield _find_duplicate_windows(distinct.filter(~in_last_bucket), window)
        pending = [distinct.filter(in_last_bucket)]
    for excerpts in pending:
        yield _find_duplicate_windows(excerpts, window)


def _find_duplicate_windows(excerpts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of windows that duplicate an earlier one. Expects complete buckets of excerpts in corpus order."""
    _, bucket, bucket_sizes = np.unique(
        excerpts["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    excerpts = excerpts.filter(bucket_sizes[bucket] > 1)
    id_order, text_hash, start, _ = _span_columns(excerpts)
    content = ByteRows.of(excerpts["excerpt"])

    # A window's corpus position packs its document's rank into the high 32 bits and its start into the low 32.
    is_new_doc = changes(id_order, text_hash)
    window_counts = content.lengths - window + 1
    corpus_positions = np.full(len(content.data), -1)
    corpus_positions[concat_ranges(content.offsets[:-1], window_counts)] = (
        concat_ranges((np.cumsum(is_new_doc) - 1) << 32 | start, window_counts)
    )

    suffixes = build_suffix_array(content.data, window)
    suffixes = suffixes[corpus_positions[suffixes] >= 0]
    positions = corpus_positions[suffixes]
    is_run_start = ~shares_prefix(content.data, suffixes, window)
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    doc_rank, start = np.divmod(
        np.sort(positions[positions > first_positions]), 1 << 32
    )
    return _merge_spans(
        id_order[is_new_doc][doc_rank],
        text_hash[is_new_doc][doc_rank],
        start,
        start + window,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in ByteRows.of(batch["text"]).slices(_SLICE_BYTES):
            duplicate_spans = batch["repeats"][row_slice]
            row = np.repeat(
                np.arange(len(texts)),
                duplicate_spans.value_lengths().fill_null(0).to_numpy(),
            )
            start, end = (
                np.sort(texts.offsets[row] + boundary.to_numpy())
                for boundary in duplicate_spans.flatten().flatten()
            )
            is_run_start = changes(row) | (start > np.roll(end, 1))
            row, start, end = (
                row[is_run_start],
                start[is_run_start],
                end[np.roll(is_run_start, -1)],
            )

            boundaries = np.concatenate(
                [[0], np.column_stack([start, end]).ravel(), [len(texts.data)]]
            )
            keep_mask = np.repeat(
                np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
            )
            span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
            spans = pa.StructArray.from_arrays(
                [start - texts.offsets[row], end - texts.offsets[row]], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": texts.lengths,
                    "removed": pa.ListArray.from_arrays(span_offsets, spans),
                    "kept": ByteRows(
                        texts.data[keep_mask],
                        texts.offsets - lengths_to_offsets(end - start)[span_offsets],
                    ).to_arrow(),
                }
            )
