"""Static rANS (range asymmetric numeral system) coding with interleaved lanes (Duda 2013; Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. Each vectorized numpy step processes one symbol
per lane, and all lanes share one stream of 32-bit words. Every few hundred steps a checkpoint records the
lane states and the stream offset, so each segment can be decoded and verified independently.
"""

import zlib
from typing import NamedTuple

import numpy as np

PRECISION = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 256

_TOTAL = 1 << PRECISION
_LOWEST_STATE = 1 << 31


class Checkpoint(NamedTuple):
    """Decoder state at the start of a segment, with the expected CRC-32 of the segment's symbols."""

    first_symbol: int
    n_symbols: int
    first_word: int
    states: bytes
    checksum: int


class CorruptBlockError(ValueError):
    """Raised when a segment does not decode to the symbols that were encoded."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** PRECISION``, giving every observed symbol at least 1."""
    is_present = counts > 0
    if is_present.sum() > _TOTAL:
        raise ValueError(f"at most {_TOTAL} distinct symbols can be coded")
    frequencies = is_present + (
        counts / max(counts.sum(), 1) * (_TOTAL - is_present.sum())
    ).astype(np.int64)
    if is_present.any():
        frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a fixed table of ``frequencies``, indexed by symbol."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._below = np.cumsum(self._frequency) - self._frequency
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a non-empty block, and return its word stream and its checkpoints in decoding order."""
        num_lanes = min(MAX_LANES, -(-len(symbols) // STEPS_PER_SEGMENT))
        states = np.full(num_lanes, _LOWEST_STATE, "<u8")
        words, num_words, checkpoints = [], 0, []
        # rANS is last in, first out, so encode in reverse for the decoder to emit the symbols in order.
        for start in reversed(range(0, len(symbols), num_lanes * STEPS_PER_SEGMENT)):
            segment = symbols[start : start + num_lanes * STEPS_PER_SEGMENT].astype(
                "<u4"
            )
            frequencies = self._frequency[segment]
            cumulative_freqs = self._below[segment]
            if not frequencies.all():
                raise ValueError("a symbol is missing from the frequency table")
            for step in reversed(range(0, len(segment), num_lanes)):
                frequency = frequencies[step : step + num_lanes]
                state = states[: len(frequency)]
                renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
                words.append(state[renorm_lanes].astype("<u4"))
                num_words += len(renorm_lanes)
                state[renorm_lanes] >>= 32
                quotient, remainder = np.divmod(state, frequency)
                state[:] = (
                    (quotient << PRECISION)
                    + remainder
                    + cumulative_freqs[step : step + num_lanes]
                )
            checkpoints.append(
                Checkpoint(
                    start,
                    len(segment),
                    -num_words,
                    states.tobytes(),
                    zlib.crc32(segment),
                )
            )
        rebased = [
            checkpoint._replace(first_word=checkpoint.first_word + num_words)
            for checkpoint in reversed(checkpoints)
        ]
        return np.concatenate(words[::-1]).tobytes(), rebased

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode one segment. Raises ``CorruptBlockError`` on a truncated stream or a checksum mismatch."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        word_offset = checkpoint.first_word
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        symbols = np.empty(checkpoint.n_symbols, "<u4")
        for step in range(0, len(symbols), len(states)):
            state = states[: len(symbols) - step]
            slot = state & (_TOTAL - 1)
            symbol = symbols[step : step + len(state)] = self._symbol_at.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequency.take(symbol) * (state >> PRECISION)
                + slot
                - self._below.take(symbol)
            )
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            if word_offset + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the word stream ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        if zlib.crc32(symbols) != checkpoint.checksum:
            raise CorruptBlockError(
                f"wrong checksum in the segment at symbol {checkpoint.first_symbol}"
            )
        return symbols
