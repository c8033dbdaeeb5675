"""Hash-based suffix sorting.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search then finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. A merge sort
vectorises the comparisons at each level, and the result is verified against the raw bytes.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from galeray.functions.arrays import splitmix64, find_run_starts

# Beyond this length there are strings whose polynomial hashes modulo 2**64 collide for every base.
MAX_SORT_DEPTH = 512


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._data = data
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefixes = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(data * self._powers)]
        )

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the hash-based LCP length of each pair of suffixes, capped at `limit` bytes."""
        left_prefix_hash = self._prefixes[left]
        right_prefix_hash = self._prefixes[right]
        # Scale each side by the other's power to avoid computing a modular inverse.
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            left_hash = (
                self._prefixes[left + candidate_lcp] - left_prefix_hash
            ) * left_scale
            right_hash = (
                self._prefixes[right + candidate_lcp] - right_prefix_hash
            ) * right_scale
            lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
        return lcp

    def precede(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts before its right suffix, comparing up to `depth` bytes."""
        lcp = self.common_extensions(left, right, depth - 1)
        return self._data[left + lcp] < self._data[right + lcp]


def _merge_sort(
    hashes: PrefixHashes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices that sort the suffixes within each run of equal `buckets`, using bottom-up merge sort."""
    starts = find_run_starts(buckets)
    sizes = np.diff(starts, append=len(suffixes))
    bucket_start = np.repeat(starts, sizes)
    bucket_size = np.repeat(sizes, sizes)
    order = np.arange(len(suffixes))
    slots = np.arange(len(suffixes))
    width = 1
    while len(slots := slots[bucket_size[slots] > width]):
        bucket_end = bucket_start[slots] + bucket_size[slots]
        right_start = np.minimum(
            slots - (slots - bucket_start[slots]) % (2 * width) + width, bucket_end
        )
        right_end = np.minimum(right_start + width, bucket_end)
        in_left = slots < right_start
        left_indices = order[slots[in_left]]
        right_indices = order[slots[~in_left]]

        # Binary search the right run for the insertion point of each suffix in the left run.
        low = right_start[in_left]
        high = right_end[in_left]
        active = np.arange(len(left_indices))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_less = hashes.precede(
                suffixes[order[middle]], suffixes[left_indices[active]], depth
            )
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )

        # The running maximum keeps output positions unique even if a hash collision corrupted a search.
        order[slots] = -1
        order[slots[in_left] + np.maximum.accumulate(low) - right_start[in_left]] = (
            left_indices
        )
        order[slots[order[slots] < 0]] = right_indices
        width *= 2
    return order


def _hash_base(attempt: int) -> int:
    """Return a pseudo-random base congruent to 3 modulo 8, which has maximal order modulo 2**64."""
    return int(splitmix64(np.array([attempt], np.uint64))[0]) & ~7 | 3


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of `data` by their 32-bit group, then by their first `depth` bytes.

    Returns the sort indices and the LCP array in sorted order. The LCP is 0 unless a suffix has the same
    group and first two bytes as its predecessor. Both results are exact: if a hash collision leaves any
    adjacent suffixes out of order, the sort is retried with a different base.
    """
    buckets = (
        groups.astype(np.int64) << 16
        | data[suffixes].astype(np.int64) << 8
        | data[suffixes + 1]
    )
    bucket_order = np.argsort(buckets)
    buckets = buckets[bucket_order]
    same_bucket_indices = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    prefixes = sliding_window_view(data, depth)
    for attempt in count(1):
        hashes = PrefixHashes(
            data, base if base and attempt == 1 else _hash_base(attempt)
        )
        order = bucket_order[
            _merge_sort(hashes, suffixes[bucket_order], buckets, depth)
        ]

        previous = suffixes[order[same_bucket_indices - 1]]
        current = suffixes[order[same_bucket_indices]]
        first_mismatch = (prefixes[previous] != prefixes[current]).argmax(axis=1)
        previous_byte = data[previous + first_mismatch]
        current_byte = data[current + first_mismatch]
        if np.all(previous_byte <= current_byte):
            lcp = np.zeros(len(suffixes), np.int64)
            lcp[same_bucket_indices] = np.where(
                previous_byte == current_byte, depth, first_mismatch
            )
            return order, lcp
