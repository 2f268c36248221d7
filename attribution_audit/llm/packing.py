"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, and the remainder into power-of-two chunks, longest first.
Each chunk becomes one sequence, and sequences are bucketed by length. Batches drawn from a single
bucket therefore need no padding, and no sequence crosses a document boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows, lengths_to_offsets
from attribution_audit.llm.documents import add_partition_offsets, with_partition_id
from attribution_audit.llm.tables import stored
from attribution_audit.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    BroadcastTokenizer,
)

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, bucket long, sequence_id long, ids binary, part int"


def decompose_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and log2 length of each chunk, in document order."""
    exponents = np.arange(max_length.bit_length())[::-1]
    chunk_counts = doc_tokens[:, None] >> exponents
    chunk_counts[:, 1:] &= 1
    doc_indices, columns = np.nonzero(chunk_counts)
    return np.repeat(doc_indices, chunk_counts[doc_indices, columns]), np.repeat(
        exponents[columns], chunk_counts[doc_indices, columns]
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    by_id: bool = False,
) -> DataFrame:
    """Return one row per sequence. Every document token, including ``end_id``, appears in exactly one sequence.

    ``start`` is the token offset within the document, ``length`` is ``2 ** bucket``, and ``ids`` holds
    little-endian 32-bit integers. ``sequence_id`` is contiguous from 0, ordered by bucket (shortest
    first) and then by input order, which avoids shuffling any text. Setting ``by_id`` adds a shuffle
    to order documents by ``row_key`` instead, making the result independent of partitioning.

    All rows are packed, including duplicates and rows with duplicate or null ids. A null or empty text yields
    one sequence containing only ``end_id``, and a very long text yields multiple full-length sequences.
    Empty input returns no rows. Other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(max_length.bit_length(), np.int64)
        for batch in batches:
            for row_slice, texts in ByteRows.of(batch["text"]).slices(
                ENCODING_SLICE_BYTES
            ):
                token_ids = tokenizer.encode(texts, end_id)
                doc_tokens = token_ids.lengths // ID_TYPE.itemsize
                doc_indices, bucket = decompose_lengths(doc_tokens, max_length)
                offsets = lengths_to_offsets(1 << bucket)
                running_counts = bucket_counts + np.cumsum(
                    bucket[:, None] == np.arange(len(bucket_counts)), axis=0
                )
                bucket_counts = running_counts[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": offsets[:-1]
                        - lengths_to_offsets(doc_tokens)[doc_indices],
                        "length": 1 << bucket,
                        "doc_tokens": doc_tokens[doc_indices],
                        "bucket": bucket,
                        "sequence_id": running_counts[np.arange(len(bucket)), bucket]
                        - 1,
                        "ids": ByteRows(
                            token_ids.data, offsets * ID_TYPE.itemsize
                        ).to_arrow(),
                        "part": batch["part"][row_slice].take(doc_indices),
                    }
                )

    # A bucket can hold much of the corpus, so number chunks within each partition instead of shuffling by bucket.
    chunks = stored(
        with_partition_id(documents, by_id).mapInArrow(chunk_documents, _PIECE_SCHEMA),
        "pieces",
    )
    sequences = add_partition_offsets(
        chunks, "sequence_id", ["bucket", "part"], F.lit(1)
    )
    return sequences.select(
        "sequence_id", "bucket", "length", "doc_id", "start", "doc_tokens", "ids"
    )
