"""Suffix array construction by bucket-pointer refinement (Schuermann and Stoye, 2007)."""

import numpy as np

from attribution_audit.llm.arrays import changes, sliding_uint64

# Prefix length, in bytes, used for the initial bucketing of suffixes.
Q = 8
# Approximate number of suffixes sorted at a time. A bucket is never split across groups.
_GROUP_SUFFIXES = 1 << 14


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by at least their first ``depth`` bytes.

    A suffix's pointer is the position of its bucket in the array. Suffixes in a bucket share their first
    ``offset`` bytes, so they are sorted by the pointers of the suffixes that start ``offset`` bytes later.
    Pointers are updated immediately, so later buckets benefit from the refined order. After a full pass,
    suffixes in each sub-bucket share twice as many bytes, and the sub-buckets are refined recursively.
    """
    qgrams = sliding_uint64(data, ">").astype(np.uint64)
    order = np.argsort(qgrams)
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Assign the suffixes at ``slots`` to one bucket per key, and return the slots in non-singleton buckets."""
        is_bucket_start = changes(sorted_keys)
        pointers[order[slots]] = np.maximum.accumulate(
            np.where(is_bucket_start, slots + 1, 0)
        )
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(slots):
            return
        buckets = pointers[order[slots]]
        group_starts = np.unique(np.searchsorted(buckets, buckets[::_GROUP_SUFFIXES]))
        unsorted_slots = []
        for group in np.split(slots, group_starts[1:]):
            suffixes = order[group]
            keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
            sort_indices = np.argsort(keys)
            order[group] = suffixes[sort_indices]
            unsorted_slots.append(split_buckets(group, keys[sort_indices]))
        refine_buckets(np.concatenate(unsorted_slots), 2 * offset)

    refine_buckets(split_buckets(np.arange(len(data)), qgrams[order]), Q)
    return order


def shares_prefix(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes (at least ``Q``) match the previous one in ``starts``."""
    words = sliding_uint64(data)
    candidates = np.arange(1, len(starts))
    for offset in [length - Q, *range(0, length - Q, Q)]:
        candidates = candidates[
            words[starts[candidates] + offset] == words[starts[candidates - 1] + offset]
        ]
    matches_previous = np.zeros(len(starts), bool)
    matches_previous[candidates] = True
    return matches_previous
