"""Word shingling, MinHash signatures, and posting list merging within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from galeray.functions.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from galeray.llm.batches import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `percent` percent. `miss` bounds the probability that a pair exactly at that threshold agrees
    on too few signature `coordinates` to be compared. This probability drops quickly for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 64
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.coordinates <= 128
            and self.min_collisions
        ):
            raise ValueError(
                "The similarity must be a percentage that up to 128 coordinates can detect."
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold whose false negative rate is at most `miss`, from the binomial CDF."""
        similarity = self.percent / 100
        n = self.coordinates
        cdf = accumulate(
            comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss for probability in cdf)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Fewer than `shingle_size` words form one shingle."""
    words = split_words(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.distinct_hashes()[
        words.indices
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * _HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
    shingles = splitmix64(shingles)
    for start, count in zip(starts[:-1].tolist(), words.counts.tolist(), strict=True):
        text_shingles = np.sort(
            shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
        )
        yield text_shingles[find_run_starts(text_shingles)]


def compute_signatures(shingle_sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return one signature per set. Each entry packs a coordinate and its MinHash value into an inverted index key."""
    coordinates = np.arange(num_perm, dtype=np.uint64)
    permutations = (splitmix64(coordinates + 1) | 1)[:, None]
    minhashes = np.full(
        (len(shingle_sets), num_perm), np.iinfo(np.uint64).max, np.uint64
    )
    for row, shingles in zip(minhashes, shingle_sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            np.minimum(
                row,
                (permutations * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=row,
            )
    return (coordinates << 56 | minhashes >> 8).astype(np.int64)


class InvertedIndex:
    """Index from keys to zero-based text indices. Each text's keys must be sorted by ascending frequency."""

    def __init__(self, keys: pa.ListArray) -> None:
        lengths = keys.value_lengths().to_numpy()
        self._size = len(keys)
        self._offsets = lengths_to_offsets(lengths)
        self._lists = (
            np.unique(keys.flatten().to_numpy(), return_inverse=True)[1] * self._size
        )
        self._postings = np.sort(
            self._lists + np.repeat(np.arange(self._size), lengths)
        )

    def matches(self, probe: int, eligible: np.ndarray, threshold: int) -> np.ndarray:
        """Return the eligible texts before `probe` that share at least `threshold` keys with it, best match first.

        Uses prefix filtering: a match cannot appear only in the probe's `threshold - 1` longest posting lists,
        so only the remaining lists (the prefix) are merged, and the long lists are checked by binary search.
        """
        posting_lists = self._lists[self._offsets[probe] : self._offsets[probe + 1]]
        prefix, long_lists = np.split(
            posting_lists, [len(posting_lists) - threshold + 1]
        )
        starts, stops = np.searchsorted(self._postings, [prefix, prefix + probe])
        prefix_counts = np.bincount(
            self._postings[concat_ranges(starts, stops - starts)] % self._size,
            minlength=probe,
        )
        candidates = np.flatnonzero((prefix_counts > 0) & eligible[:probe])
        targets = long_lists[:, None] + candidates
        collisions = prefix_counts[candidates] + (
            self._postings[np.searchsorted(self._postings, targets)] == targets
        ).sum(0)
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= threshold)]
        ]


class ShingleSets:
    """Full shingle sets for a batch of texts, used for exact one-to-many Jaccard comparisons."""

    def __init__(self, texts: pa.Array, config: MinHashConfig) -> None:
        shingle_sets = list(compute_shingle_sets(texts, config.shingle_words))
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self._percent = config.percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sets = np.split(
            encoded.indices.to_numpy(), lengths_to_offsets(self._sizes)[1:-1]
        )
        self._in_probe = np.zeros(len(encoded.dictionary), bool)

    def resembling(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity to `probe` meets the threshold."""
        self._in_probe[self._sets[probe]] = True
        hits = self._in_probe.take(
            np.concatenate([self._sets[candidate] for candidate in candidates])
        )
        self._in_probe[self._sets[probe]] = False
        n_shared = np.add.reduceat(
            hits, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= self._percent * (self._sizes[probe] + self._sizes[candidates] - n_shared)
        ]
