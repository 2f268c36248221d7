"""Anchor each fixed-length text window at its minimum-hash q-gram (winnowing; Schleimer et al., 2003).

The anchor depends only on the window's bytes, so identical windows have the same anchor at the same offset.
Adjacent windows usually share an anchor, so there are far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np

from attribution_audit.llm.arrays import ByteRows, changes, sliding_uint64, hash_uint64

# Number of windows hashed per chunk, sized to fit in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    ``first`` and ``last`` are the start offsets of a run's first and last window. ``position`` and ``gram``
    are the offset and hash of its anchor q-gram.
    """

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    position: np.ndarray
    gram: np.ndarray


def qgram_length(window_size: int) -> int:
    """Return about a third of the window size: long enough to be rare, short enough for many windows to share."""
    return 8 * min(4, max(1, window_size // 24))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_anchors(texts: ByteRows, window_size: int) -> Anchors:
    """Find the anchors of all windows contained in a single row. Positions are offsets into ``texts.data``."""
    qgram_size = qgram_length(window_size)
    run_chunks = [np.empty((3, 0), np.int64)]
    prev_position = -1
    for chunk_start in range(0, len(texts.data) - window_size + 1, _STRIDE):
        chunk = texts.data[chunk_start : chunk_start + _STRIDE + window_size - 1]
        words = sliding_uint64(chunk).copy()
        n_qgrams = len(chunk) - qgram_size + 1
        hashes = hash_uint64(words[:n_qgrams])
        for offset in range(8, qgram_size, 8):
            hashes = hash_uint64(hashes + words[offset : offset + n_qgrams])
        # Pack the position into the low bits, so the minimum also gives the argmin, with the leftmost breaking ties.
        minima = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(n_qgrams, dtype=np.uint64),
            window_size - qgram_size + 1,
        )
        first = np.flatnonzero(changes(minima))
        positions = (minima[first] & _POSITION_MASK).astype(np.int64)
        runs = np.stack(
            [
                chunk_start + first,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            ]
        )
        run_chunks.append(runs[:, runs[1] != prev_position])
        prev_position = runs[1, -1]
    run_starts, run_positions, run_hashes = np.concatenate(run_chunks, axis=1)

    # Rows are concatenated, so split runs at each row's window range and drop windows that cross a row boundary.
    stops = np.maximum(texts.offsets[:-1], texts.offsets[1:] - window_size + 1)
    bounds = np.sort(np.concatenate([run_starts, texts.offsets, stops]))
    bounds = bounds[changes(bounds)]
    row_indices = texts.rows_at(bounds[:-1])
    within_row = bounds[:-1] < stops[row_indices]
    first = bounds[:-1][within_row]
    last = bounds[1:][within_row] - 1
    run_indices = np.searchsorted(run_starts, first, "right") - 1
    return Anchors(
        row_indices[within_row],
        first,
        last,
        run_positions[run_indices],
        run_hashes[run_indices],
    )
