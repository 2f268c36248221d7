"""Shared helpers for document operators: row keys, row ordering and batched text UDFs.

A document table must have ``doc_id`` and ``text`` columns. Ids may be null or duplicated, so rows are keyed
by their id and a hash of their text. Rows that match on both are treated as the same document.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribution_audit.llm.arrays import ByteRows

# Intermediate arrays are many times larger than the input text, so tasks process this many bytes at a time.
SLICE_BYTES = 1 << 20
_MAX_DOC_ID = (1 << 63) - 1


def row_key(documents: DataFrame) -> Column:
    """Build a non-null struct key that sorts by id (nulls last), breaking ties by a hash of the text."""
    doc_id = documents["doc_id"].cast("long")
    text = F.coalesce(documents["text"], F.lit(""))
    return F.struct(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("id_order"),
        F.xxhash64(doc_id.isNull(), text).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``row_key``, ``doc_id`` and ``text`` (as UTF-8 bytes) to avoid column name collisions."""
    return documents.select(
        row_key(documents).alias("row_key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )


def deterministic_uniform(seed: str, key: Column) -> Column:
    """Hash ``seed`` and ``key`` to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(
        1 << 52
    )


def with_partition_id(documents: DataFrame, by_id: bool) -> DataFrame:
    """Return ``doc_id``, ``text`` and the partition id as ``part``, sorted by ``row_key`` if ``by_id`` is set."""
    texts = select_keyed_texts(documents)
    if by_id:
        texts = texts.repartitionByRange("row_key").sortWithinPartitions("row_key")
    return texts.select("doc_id", "text", F.spark_partition_id().alias("part"))


def add_partition_offsets(
    df: DataFrame, counter_col: str, partition_cols: Sequence[str], size: Column
) -> DataFrame:
    """Convert a per-partition counter to a global one by adding the total ``size`` of all preceding partitions.

    Only the per-partition totals are accumulated and broadcast, so the cardinality of ``partition_cols``
    must depend on the number of partitions rather than the number of rows.
    """
    totals = df.groupBy(*partition_cols).agg(F.sum(size).alias("size"))
    running_total = F.sum("size").over(Window.orderBy(*partition_cols))
    offsets = totals.select(
        *partition_cols, (running_total - F.col("size")).alias("before")
    )
    joined = df.join(F.broadcast(offsets), list(partition_cols))
    return joined.withColumn(counter_col, F.col(counter_col) + F.col("before")).drop(
        "before"
    )


def map_texts(
    text: Column,
    batch_fn: Callable[[ByteRows], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a text column in size-limited batches of whole texts, treating nulls as empty."""

    @F.arrow_udf(result_type)
    def apply_in_batches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts) for _, texts in ByteRows.of(column).slices(slice_bytes)]
        )

    return apply_in_batches(text.cast("binary"))
