"""Vectorised NumPy helpers for processing batches without per-byte Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a multiplicative hash to uint64 values, XORing the high 32 bits into the low 32 bits."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


@dataclass(frozen=True)
class ByteRows:
    """Byte strings in a contiguous buffer: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> ByteRows:
        """Create an instance from an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]].tobytes()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, max_bytes: int) -> Iterator[tuple[slice, ByteRows]]:
        """Yield batches of consecutive rows totalling at most ``max_bytes``. A larger row is yielded alone, unsplit."""
        start = 0
        while start < len(self):
            stop = max(start + 1, int(self.rows_at(self.offsets[start] + max_bytes)))
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), ByteRows(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = stop

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
