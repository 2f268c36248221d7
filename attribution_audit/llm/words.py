"""Vectorized splitting of text batches into words, numbers and single punctuation marks."""

from typing import NamedTuple

import numpy as np

from attribution_audit.llm.arrays import (
    ByteRows,
    changes,
    sliding_uint64,
    concat_ranges,
    hash_uint64,
)

SPACE, LETTER, DIGIT, MARK = range(4)


def _classify_byte(byte: int) -> int:
    if byte <= 0x20:
        return SPACE
    # Treat non-ASCII bytes as letters so that multi-byte characters are never split.
    if byte >= 0x80 or chr(byte).isalpha():
        return LETTER
    return DIGIT if chr(byte).isdigit() else MARK


BYTE_CLASS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """The start and end byte offsets of each token in a batch."""

    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """The row index and hash of each token in a batch."""

    rows: np.ndarray
    hashes: np.ndarray

    def distinct(self) -> "Words":
        """Deduplicate words within each row, sorting the result by row and hash."""
        order = np.lexsort((self.hashes, self.rows))
        unique_indices = order[changes(self.rows[order], self.hashes[order])]
        return Words(self.rows[unique_indices], self.hashes[unique_indices])


def split_tokens(texts: ByteRows) -> Tokens:
    """Split texts into letter runs, digit runs and single punctuation marks. Tokens never span two texts."""
    classes = BYTE_CLASS.take(texts.data)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == MARK)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(classes[bounds[:-1]] != SPACE)
    return Tokens(bounds[token_idx], bounds[token_idx + 1])


def hash_tokens(texts: ByteRows, tokens: Tokens) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each token."""
    windows = sliding_uint64(texts.data)
    lengths = tokens.ends - tokens.starts
    hashes = hash_uint64(
        windows[tokens.starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    long_tokens = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, num_extra_chunks)
    offset = 8 * concat_ranges(1, num_extra_chunks)
    chunks = (
        windows[tokens.starts[token_idx] + offset]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[token_idx] - offset, 8)]
    )
    np.add.at(
        hashes, token_idx, hash_uint64(hash_uint64(chunks) + offset.astype(np.uint64))
    )
    return hashes


def hashed_words(texts: ByteRows) -> Words:
    """Hash all tokens in text order. Hashes are case-sensitive, and each punctuation mark is a token."""
    tokens = split_tokens(texts)
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(tokens.starts, texts.offsets))
    )
    return Words(row_indices, hash_tokens(texts, tokens))
