"""Executor-side NumPy helpers for segments, runs and hashes."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_THRESHOLD_BYTES = 31 << 20

# Arrays smaller than this use `np.searchsorted`, which needs only a single call.
_SMALL_ARRAY_SIZE = 2_000

# Minimum rows per cell for a joint histogram to be worth the cost of computing its marginals.
_MIN_ROWS_PER_ENTRY = 2


def configure_malloc() -> None:
    """Raise the mmap threshold so temporary arrays reuse memory instead of causing page faults.

    The allocator returns large blocks directly to the OS until a larger block has been freed;
    see `M_MMAP_THRESHOLD` in mallopt(3). The block allocated here is never accessed, so it costs nothing.
    """
    np.empty(_MALLOC_THRESHOLD_BYTES, np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def bins_of(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of edges strictly below it, given up to 255 sorted edges.

    The binary search is vectorized across all values to avoid branch mispredictions.
    """
    if len(values) < _SMALL_ARRAY_SIZE:
        return np.searchsorted(edges, values).astype(np.uint8)
    padded_edges = np.append(edges, np.full(256 - len(edges), np.inf))
    bins = np.zeros(len(values), np.uint8)
    for bit in reversed(range(len(edges).bit_length())):
        bins += (padded_edges[2**bit - 1 :].take(bins, mode="wrap") < values).view(
            np.uint8
        ) * np.uint8(2**bit)
    return bins


def compute_histograms(
    columns: np.ndarray,
    num_bins: int,
    groups: np.ndarray,
    num_groups: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum row `weights` by column, group and bin, given each row's bin indices and group index.

    The scatter-add dominates the cost, so several columns share one joint histogram whose marginals
    are the per-column histograms.
    """
    cols_per_pass = 1
    histograms = np.empty((len(columns), num_groups, num_bins), weights.dtype)
    while cols_per_pass < len(
        columns
    ) and _MIN_ROWS_PER_ENTRY * num_groups * num_bins ** (cols_per_pass + 1) <= len(
        weights
    ):
        cols_per_pass += 1
    groups = groups.astype(np.min_scalar_type(num_groups * num_bins**cols_per_pass))
    for start in range(0, len(columns), cols_per_pass):
        flat_indices = groups.copy()
        column_batch = columns[start : start + cols_per_pass]
        for column in column_batch:
            flat_indices *= num_bins
            np.add(flat_indices, column, out=flat_indices, casting="unsafe")
        joint_hist = np.zeros(num_groups * num_bins ** len(column_batch), weights.dtype)
        np.add.at(joint_hist, flat_indices.astype(np.intp), weights)
        for column_hist in histograms[start : start + cols_per_pass]:
            joint_hist = joint_hist.reshape(num_groups, num_bins, -1)
            column_hist[:], joint_hist = np.einsum("gbo->gb", joint_hist), np.einsum(
                "gbo->go", joint_hist
            )
    return histograms


def blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy of a tall matrix, copying in blocks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for rows in chunk_slices(len(matrix), 256):
        transposed[:, rows] = matrix[rows].T
    return transposed


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterable[tuple[int, int]]:
    """Return consecutive (start, stop) ranges, each totalling at most `target_weight` excluding its last item."""
    return pairwise(
        [
            *find_run_starts(
                lengths_to_offsets(weights)[:-1] // target_weight
            ).tolist(),
            len(weights),
        ]
    )


def chunk_slices(length: int, chunk_size: int) -> Iterable[slice]:
    """Return consecutive slices of `chunk_size` items, with a minimum chunk size of 1."""
    chunk_size = max(int(chunk_size), 1)
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def cumsum_in_place(values: np.ndarray) -> np.ndarray:
    """Compute cumulative sums in place along axis 0. Several times faster than `cumsum` when that axis is short."""
    for previous, current in pairwise(values):
        current += previous
    return values
