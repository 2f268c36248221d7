"""A size-bounded cache mapping words to token ids, with vectorized batch lookups."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from attribution_audit.llm.arrays import ByteRows
from attribution_audit.llm.words import Tokens, hash_tokens

_BYTES_PER_CALL = 4 << 10


class _ByteStringBuffer:
    """A list of byte strings that grows in place and supports zero-copy reads."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("i", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, rows: ByteRows) -> None:
        self._offsets.frombytes(
            (len(self._data) + rows.offsets[1:]).astype(np.intc).tobytes()
        )
        self._data += rows.data.data

    def truncate(self, count: int) -> None:
        del self._data[self._offsets[count] :], self._offsets[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class WordCache:
    """A cache of token ids per word. Lookups use a hash, then compare bytes to rule out collisions.

    When the cache is full, the newest half is evicted, since words first seen late tend to be rare.
    """

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()
        # Sentinel: an empty word with the maximum hash keeps every binary search result in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._places = np.zeros(1, np.int32)
        for buffer in (self._words, self._ids):
            buffer.extend(ByteRows.of(pa.array([b""])))

    def ids_of(
        self, words: pa.Array, encode: Callable[[ByteRows], ByteRows]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode`` on cache misses in small batches."""
        rows = ByteRows.of(words)
        hashes = hash_tokens(rows, Tokens(rows.offsets[:-1], rows.offsets[1:]))
        hash_order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )

        misses = hash_order[is_miss[hash_order]]
        indices[is_miss] = len(self._words) + np.arange(len(misses))
        for _, batch in ByteRows.of(words.filter(is_miss)).slices(_BYTES_PER_CALL):
            self._ids.extend(encode(batch))
            self._words.extend(batch)
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], indices[misses])
        ids = self._ids.take(indices)

        while (
            len(self._words) > 1
            and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            for buffer in (self._words, self._ids):
                buffer.truncate(half)
            self._hashes, self._places = (
                self._hashes[self._places < half],
                self._places[self._places < half],
            )
        return ids
