"""Executor-side array helpers for processing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from galeray.functions.arrays import splitmix64, lengths_to_offsets, split_by_weight

# Text is processed in slices of about this many bytes to bound the size of temporary arrays.
SLICE_BYTES = 2 << 20

# Bitmasks selecting the first 0 to 8 bytes of a little-endian integer.
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def split_by_text_size(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, min_row_bytes: int = 16
) -> Iterable[tuple[int, int]]:
    """Return row ranges of about `target_bytes` of text. Rows count as at least `min_row_bytes` and are never split."""
    return split_by_weight(
        np.maximum(pc.binary_length(texts).to_numpy(), min_row_bytes), target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about `target_bytes` of the `text` column."""
    for batch in batches:
        for start, stop in split_by_text_size(batch["text"], target_bytes):
            yield batch[start:stop]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each word's index into it, and the word count per text."""

    distinct: pa.Array
    indices: np.ndarray
    counts: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, tokenized as in `split_words`, and the word count per text.

    Words of up to 16 bytes are read from the buffer as two 64-bit integers to avoid allocating strings.
    """
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.insert(data, np.append(offsets, np.full(16, len(data))), ord(" "))
    is_space = (padded == ord(" ")) | (padded - ord("\t") <= ord("\r") - ord("\t"))
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))
    hashes = splitmix64(
        uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    ) + (lengths.view(np.uint64) << 32)
    over_8_bytes = np.flatnonzero(lengths > 8)
    second_blocks = uint64_view[starts[over_8_bytes] + 8] & _PREFIX_MASKS.take(
        lengths[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = splitmix64(hashes[over_8_bytes]) ^ second_blocks
    over_16_bytes = np.flatnonzero(lengths > 16)
    word_bytes = (
        padded[start:end]
        for start, end in zip(starts[over_16_bytes], ends[over_16_bytes], strict=True)
    )
    hashes[over_16_bytes] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
    )
    return splitmix64(hashes), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )
