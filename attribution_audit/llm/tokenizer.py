"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word.

Tokenizers that split on whitespace and punctuation encode a word the same way in any context. Texts
are therefore split at word boundaries, and only words missing from the worker's cache reach the
library. Other tokenizers fall back to encoding whole texts.
"""

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from attribution_audit.llm.arrays import ByteRows
from attribution_audit.llm.word_memory import WordCache

# Token ids are passed and returned as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE = np.dtype("<u4")
# Larger slices contain more repeated words, so deduplication saves more work.
ENCODING_SLICE_BYTES = 4 << 20

_CACHE_BYTES = 64 << 20
# Uncached words are joined with this Unicode noncharacter and encoded in one call, unless a word contains it.
_SEPARATOR = "\ufdd0"
_PROBE_TEXT = "It's a  test,\n\n of the cafés: 12 345 ... \n\tEnd.\nOne-more(x) y'all a_b#1 so!? \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, definition: str, memory_bytes: int = _CACHE_BYTES) -> None:
        self._definition = definition
        self._memory = WordCache(memory_bytes)
        self._separating = _load_tokenizer(definition)
        special_text = "".join(
            token.content
            for token in self._separating.get_added_tokens_decoder().values()
        )
        self._separating.add_special_tokens([_SEPARATOR])

        # Do not split on punctuation that appears in a special token, as that could break the token apart.
        self._ends_word = np.isin(
            np.arange(256),
            [ord(ch) for ch in string.punctuation if ch not in special_text],
        )
        probe = ByteRows.of(pa.array([_PROBE_TEXT + special_text]))
        expected_ids = _encode_uncached(self._separating, probe.row(0))
        self._by_word = (
            self._encode_pieces(probe, self._word_bounds(probe)).row(0)
            == expected_ids.tobytes()
        )

    def encode(self, texts: ByteRows) -> ByteRows:
        """Encode each text without adding special tokens. Any already in the text map to their ids."""
        return self._encode_pieces(
            texts,
            self._word_bounds(texts) if self._by_word else np.unique(texts.offsets),
        )

    def _word_bounds(self, texts: ByteRows) -> np.ndarray:
        """Find split offsets: row boundaries, space or newline after known non-whitespace, punctuation after a letter."""
        data = texts.data
        is_non_space = (data > 0x20) & (data < 0x7F)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        word_ends = (
            np.flatnonzero(is_letter[:-1] & is_non_space[1:] & ~is_letter[1:]) + 1
        )
        # Two-byte UTF-8 characters with a lead byte in this range are never whitespace.
        is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_non_space[:-1] & (
            (data[1:] == 0x20) | (data[1:] == 0x0A)
        )
        is_boundary[word_ends] = self._ends_word[data[word_ends]]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, texts: ByteRows, bounds: np.ndarray) -> ByteRows:
        pieces = ByteRows(texts.data, bounds).to_arrow().dictionary_encode()
        ids = ByteRows.of(
            self._memory.ids_of(pieces.dictionary, self._encode_new).take(
                pieces.indices
            )
        )
        return ByteRows(ids.data, ids.offsets[np.searchsorted(bounds, texts.offsets)])

    def _encode_new(self, words: ByteRows) -> ByteRows:
        separator = np.frombuffer(_SEPARATOR.encode(), np.uint8)
        joined = np.insert(
            words.data,
            np.repeat(words.offsets, len(separator)),
            np.tile(separator, len(words) + 1),
        )
        ids = _encode_uncached(self._separating, joined.tobytes())
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        if is_separator.sum() != len(words) + 1:
            ids_per_word = (
                _encode_uncached(self._unchanged, words.row(i)).tobytes()
                for i in range(len(words))
            )
            return ByteRows.of(pa.array(ids_per_word))
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return ByteRows(ids[~is_separator].view(np.uint8), offsets * ID_TYPE.itemsize)

    @cached_property
    def _unchanged(self) -> Tokenizer:
        return _load_tokenizer(self._definition)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_uncached(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, ID_TYPE)


class BroadcastTokenizer:
    """A tokenizer for use in Spark tasks. Its definition is broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.highest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: ByteRows, end_id: int | None = None) -> ByteRows:
        """Return the token ids of each text, appending ``end_id`` if given."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        # Each worker has a single core, so the library's parallelism is disabled.
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachedWordEncoder(state["definition"])
        ids = state["encoder"].encode(texts)
        if end_id is None:
            return ids
        terminated_ids = np.insert(
            ids.data.view(ID_TYPE), ids.offsets[1:] // ID_TYPE.itemsize, end_id
        )
        return ByteRows(
            terminated_ids.view(np.uint8),
            ids.offsets + ID_TYPE.itemsize * np.arange(len(ids) + 1),
        )
