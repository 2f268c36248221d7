"""Store a corpus as a single entropy-coded stream of token ids that supports parallel reads.

Each version consists of two Parquet tables, so Spark handles the commits and any file system works:

``frequencies``
    ``token`` and ``frequency``, computed over the whole corpus and shared by all blocks.
``blocks``
    One row per contiguous run of whole documents: the ``start`` and ``stop`` stream offsets, the ``doc_ids``
    and their ``lengths``, the rANS ``words``, and the ``checkpoints`` with their checksums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from attribution_audit.llm.arrays import ByteRows, changes, lengths_to_offsets
from attribution_audit.llm.documents import add_partition_offsets, with_partition_id
from attribution_audit.llm.rans import Checkpoint, RansCoder, scale_counts
from attribution_audit.llm.tables import low_memory_writes
from attribution_audit.llm.tokenizer import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    BroadcastTokenizer,
)
from attribution_audit.sinks.versions import VersionStore
from attribution_audit.sinks.workspace import StagingArea

BLOCK_TOKENS = 1 << 20

_CHECKPOINT_TYPE = pa.struct(
    {
        "first_symbol": "int64",
        "n_symbols": "int64",
        "first_word": "int64",
        "states": "binary",
        "checksum": "int64",
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "words": pa.binary(),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
    }
)
_TOKENIZED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "part": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "counts": pa.list_(pa.struct({"token": "int64", "count": "int64"})),
    }
)
# Blocks are large rows that are already compressed. Small row groups let readers split and skip them.
_BLOCK_WRITE_OPTIONS = {"compression": "none", "parquet.block.size": 16 << 20}


class TokenStore:
    """A versioned store of compressed token ids at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        """Tokenize each document in full, append ``end_id``, and write the ids in ascending ``doc_id`` order.

        Rows are not deduplicated. Null ``doc_id`` values sort last, and ties are broken by a hash of
        the text. A null or empty text is stored as just ``end_id``, and a document longer than
        ``block_tokens`` gets its own block. Empty input produces an empty store. Extra columns
        are ignored. Readers see the previous version until the new one is committed.
        """
        tokenizer = BroadcastTokenizer(self._spark, tokenizer_path)
        id_type = np.min_scalar_type(max(tokenizer.highest_id, end_id))
        version = self._versions.next_folder()
        version_dir = f"{self._versions.path}/{version}"
        with StagingArea(self._spark) as staging, low_memory_writes(self._spark):
            tokenized = staging.save(
                _tokenize_in_order(documents, tokenizer, end_id, id_type)
            )
            counts = tokenized.select(F.inline("counts")).groupBy("token").sum("count")
            frequencies = scale_counts(_to_vocab_array(counts))
            frequency_table = pa.table(
                {"token": np.arange(len(frequencies)), "frequency": frequencies}
            )
            self._spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
                f"{version_dir}/frequencies"
            )

            with_offsets = add_partition_offsets(
                tokenized.where("n_tokens > 0"), "start", ["part"], F.col("n_tokens")
            )
            blocks = _encode_blocks(
                with_offsets.drop("counts"), id_type, frequencies, block_tokens
            )
            blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(
                f"{version_dir}/blocks"
            )
        self._versions.complete(version, [version])

    def documents(self) -> DataFrame:
        """Decode all documents into rows of ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``."""
        blocks, frequencies = self._open()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = RansCoder(frequencies)
            for block in _iter_rows(batches):
                segments = [
                    coder.decode(block["words"], Checkpoint(**ckpt))
                    for ckpt in block["checkpoints"]
                ]
                offsets = lengths_to_offsets(block["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": block["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ByteRows(
                            np.concatenate(segments).view(np.uint8),
                            offsets * ID_TYPE.itemsize,
                        ).to_arrow(),
                    }
                )

        return blocks.mapInArrow(
            decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in the range ``[start, stop)`` as rows of ``start`` and ``ids``.

        Only the segments that overlap the range are decoded, each from its own checkpoint.
        """
        blocks, frequencies = self._open()

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = RansCoder(frequencies)
            for block in _iter_rows(batches):
                for ckpt in block["checkpoints"]:
                    offset = block["start"] + ckpt["first_symbol"]
                    low = max(start, offset)
                    high = min(stop, offset + ckpt["n_symbols"])
                    if low < high:
                        ids = coder.decode(block["words"], Checkpoint(**ckpt))[
                            low - offset : high - offset
                        ]
                        yield pa.record_batch({"start": [low], "ids": [ids.tobytes()]})

        overlapping = blocks.where((F.col("start") < stop) & (F.col("stop") > start))
        return overlapping.mapInArrow(decode, "start long, ids binary")

    def _open(self) -> tuple[DataFrame, np.ndarray]:
        """Read the blocks and token frequencies of the latest committed version."""
        (version,) = self._versions.require_latest()["live"]
        version_dir = f"{self._versions.path}/{version}"
        frequencies = _to_vocab_array(
            self._spark.read.parquet(f"{version_dir}/frequencies")
        )
        return self._spark.read.parquet(f"{version_dir}/blocks"), frequencies


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def _to_vocab_array(df: DataFrame) -> np.ndarray:
    """Collect (token, value) rows, at most one per token, into a dense array indexed by token id."""
    tokens, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(tokens.max(initial=0) + 1, np.int64)
    dense[tokens] = values
    return dense


def _tokenize_in_order(
    documents: DataFrame, tokenizer: BroadcastTokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize documents with partition-relative ``start`` offsets. Each partition ends with a ``counts``-only row."""
    vocab_size = max(tokenizer.highest_id, end_id) + 1

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows, texts in ByteRows.of(batch["text"]).slices(ENCODING_SLICE_BYTES):
                encoded = tokenizer.encode(texts, end_id)
                ids = encoded.data.view(ID_TYPE).astype(id_type)
                offsets = encoded.offsets // ID_TYPE.itemsize
                packed_ids = ByteRows(
                    ids.view(np.uint8), offsets * id_type.itemsize
                ).to_arrow()
                columns = [
                    batch["doc_id"][rows],
                    batch["part"][rows],
                    counts.sum() + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [*columns, packed_ids, pa.nulls(len(texts))],
                    schema=_TOKENIZED_SCHEMA,
                )
                counts += np.bincount(ids, minlength=vocab_size)
        totals = pa.StructArray.from_arrays(
            [np.flatnonzero(counts), counts[counts > 0]], ["token", "count"]
        )
        nulls = [pa.nulls(1)] * (len(_TOKENIZED_SCHEMA) - 1)
        yield pa.record_batch(
            [*nulls, pa.ListArray.from_arrays([0, len(totals)], totals)],
            schema=_TOKENIZED_SCHEMA,
        )

    return with_partition_id(documents, by_id=True).mapInArrow(
        tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)
    )


def _encode_blocks(
    tokenized: DataFrame, id_type: np.dtype, frequencies: np.ndarray, block_tokens: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for run in _split_contiguous_runs(batches):
            for rows, ids in ByteRows.of(run["ids"]).slices(
                block_tokens * id_type.itemsize
            ):
                symbols = ids.data.view(id_type)
                start = run["start"][rows.start].as_py()
                words, checkpoints = coder.encode(symbols)
                block = {
                    "start": start,
                    "stop": start + len(symbols),
                    "doc_ids": run["doc_id"][rows].to_pylist(),
                    "lengths": run["n_tokens"][rows].to_pylist(),
                    "words": words,
                    "checkpoints": [ckpt._asdict() for ckpt in checkpoints],
                }
                yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)

    return tokenized.mapInArrow(encode, from_arrow_schema(_BLOCK_SCHEMA))


def _split_contiguous_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches where adjacent documents are not contiguous in the stream, such as at file boundaries."""
    for batch in batches:
        base_offsets = (
            batch["start"].to_numpy()
            - lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        )
        bounds = [*np.flatnonzero(changes(base_offsets)), batch.num_rows]
        for start, stop in zip(bounds, bounds[1:]):
            yield batch[start:stop]
