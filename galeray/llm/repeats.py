"""Exact substring deduplication across documents, using a distributed suffix sort.

A window is the first `length` bytes of a suffix. Its key is its minimiser, the minimum hash of the
seeds within it, so equal windows have equal keys and only windows with the same key need to be sorted together.
Adjacent windows usually share a key and are shuffled together as one substring, called a context.

Documents are shuffled once, into chunks. Each chunk then sends two rounds of requests to the buckets of its keys:

1. Frequency requests count each key's occurrences. Most keys occur once, so their windows need no sorting.
2. Repeat requests find which windows of the remaining contexts occur in an earlier document. The bucket sorts
   the suffixes (`galeray.llm.suffix_sort`) and checks the longest common prefix (LCP) of adjacent ones.

Each chunk deduplicates its keys and contexts before sending them. To limit skew, the windows of a hot key
are spread over all buckets by their own hash. Responses preserve request order, so neither needs to
carry positions. When there are too many buckets for a chunk to write to each one, messages are batched
and relayed (`galeray.llm.parcels`), which keeps the number of shuffled rows linear in the input size.
"""

from collections.abc import Callable, Sequence
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.functions.arrays import (
    splitmix64,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    find_run_starts,
    count_unique,
)
from galeray.llm.batches import to_binary_array, to_list_array, get_bytes_and_offsets
from galeray.llm.corpus import select_id_and_text
from galeray.llm.parcels import PAYLOAD_SCHEMA, ShuffleRouter, deserialize_payloads
from galeray.llm.suffix_sort import MAX_SORT_DEPTH, sort_suffixes

CHUNK_BYTES = 4 << 20
HOT_KEY_THRESHOLD = 16_384

# Up to this many buckets, each message holds dozens of keys, so relaying it costs more than shuffling it as a row.
MESSAGES_PER_SENDER = 8192

# Key frequency classes. Class 1 covers keys that are repeated but not hot.
_UNIQUE, _HOT = 0, 2
_NO_KEY = np.iinfo(np.uint64).max
_NO_ID = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_SIZE = 1 << 16
_RESPONSE_SCHEMA = pa.schema(
    {
        "chunk": "int32",
        "bucket": "int32",
        "frequency": "binary",
        "first": "binary",
        "end": "binary",
    }
)


class _Layout(NamedTuple):
    """Job parameters: the window length, the number of buckets and the hot key threshold."""

    length: int
    buckets: int
    hot_count: int

    @property
    def seed_bytes(self) -> int:
        return 8 * max(self.length // 16, 1)

    @property
    def seeds_per_window(self) -> int:
        return self.length - self.seed_bytes + 1


class _Runs(NamedTuple):
    """Runs of consecutive windows, stored as parallel arrays of start offsets, window counts and shared keys."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def cut(self, max_sizes: np.ndarray) -> "_Runs":
        """Split each run into runs no longer than its entry in `max_sizes`."""
        n_parts = -(-self.sizes // max_sizes)
        max_sizes = np.repeat(max_sizes, n_parts)
        offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * max_sizes
        sizes = np.minimum(np.repeat(self.sizes, n_parts) - offsets, max_sizes)
        return _Runs(
            np.repeat(self.starts, n_parts) + offsets,
            sizes,
            np.repeat(self.keys, n_parts),
        )


def _compute_minimisers(
    data: np.ndarray, start: int, stop: int, layout: _Layout
) -> np.ndarray:
    words = (
        np.ndarray(stop - start + layout.length - 8, "<u8", data, start, (1,))
        * _HASH_MULTIPLIER
    )
    words ^= words >> 32
    hashes = np.zeros(stop - start + layout.seeds_per_window - 1, np.uint64)
    for offset in range(0, layout.seed_bytes, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    seeds_covered = 1
    while step := min(seeds_covered, layout.seeds_per_window - seeds_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        seeds_covered = seeds_covered + step
    return hashes


class _Chunk:
    """Documents sorted by id and concatenated into one byte array, with their runs of windows."""

    def __init__(self, docs: pa.Table, layout: _Layout) -> None:
        self.layout = layout
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.docs["doc_id"].fill_null(_NO_ID).to_numpy()
        self.data, self.offsets = get_bytes_and_offsets(
            self.docs["text"].combine_chunks()
        )
        n_windows = len(self.data) - layout.length + 1
        batches = [
            self._runs(start, min(start + _BATCH_SIZE, n_windows))
            for start in range(0, n_windows, _BATCH_SIZE)
        ]
        empty_runs = _Runs(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        )
        runs = _Runs(*map(np.concatenate, zip(empty_runs, *batches, strict=True)))
        self.runs = runs.cut(
            np.full(len(runs.starts), min(layout.seeds_per_window, 255))
        )

    def _runs(self, start: int, stop: int) -> _Runs:
        keys = _compute_minimisers(self.data, start, stop, self.layout)
        lookahead = self.layout.length - 1
        doc_ends = (
            self.offsets[
                slice(*np.searchsorted(self.offsets, [start + 1, stop + lookahead]))
            ]
            - start
        )
        cross_doc_starts = np.maximum(doc_ends - lookahead, 0)
        keys[
            concat_ranges(
                cross_doc_starts, np.minimum(doc_ends, len(keys)) - cross_doc_starts
            )
        ] = _NO_KEY
        starts = find_run_starts(keys)
        valid = keys[starts] != _NO_KEY
        return _Runs(
            start + starts[valid],
            np.diff(starts, append=len(keys))[valid],
            splitmix64(keys[starts[valid]]),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def addressed(self, keys: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Group sorted keys into one request per bucket. Return the `chunk` and `bucket` columns and key offsets."""
        buckets = ((keys >> 32) * np.uint64(self.layout.buckets) >> 32).astype(np.int32)
        starts = find_run_starts(buckets)
        routing = {
            "chunk": np.full(len(starts), self.docs["chunk"][0].as_py(), np.int32),
            "bucket": buckets[starts],
        }
        return routing, np.append(starts, len(keys))


class _Contexts:
    """A chunk's runs with non-unique keys, and their distinct contexts sorted by key."""

    def __init__(self, chunk: _Chunk, frequencies: pa.Table) -> None:
        key_frequency = _unpack_column(
            frequencies.sort_by("bucket"), "frequency", np.uint8
        )
        run_frequency = key_frequency[
            np.unique(chunk.runs.keys, return_inverse=True)[1]
        ]
        is_repeated = run_frequency != _UNIQUE
        runs = _Runs(*(values[is_repeated] for values in chunk.runs))
        is_hot = run_frequency[is_repeated] == _HOT
        self.runs = runs.cut(np.where(is_hot, 1, runs.sizes))
        is_hot = np.repeat(is_hot, np.where(is_hot, runs.sizes, 1))

        lengths = self.runs.sizes + chunk.layout.length - 1
        encoded = _extract_substrings(
            chunk.data, self.runs.starts, lengths
        ).dictionary_encode()
        # Dictionary indices follow order of first occurrence, so a context's first run is in its earliest document.
        first_runs = find_run_starts(np.maximum.accumulate(encoded.indices.to_numpy()))
        keys = self.runs.keys[first_runs]
        hot_windows = encoded.dictionary.filter(is_hot[first_runs]).to_pylist()
        keys[is_hot[first_runs]] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, hot_windows), np.uint64
        )

        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.texts = encoded.dictionary.take(order)
        self.first_runs = first_runs[order]
        self.of_run = np.argsort(order)[encoded.indices.to_numpy()]
        self.id_of_run = chunk.ids[chunk.row_at(self.runs.starts)]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    width = lengths.max(initial=1)
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    masks = np.arange(width) < np.arange(width + 1)[:, None]
    batches = (
        to_binary_array(
            windows[starts[low:high]][masks[lengths[low:high]]],
            lengths_to_offsets(lengths[low:high]),
        )
        for low, high in split_by_weight(lengths, 16 * _BATCH_SIZE)
    )
    return pa.concat_arrays([pa.array([], pa.binary()), *batches])


class _DirectExchange:
    """Shuffles each message as its own row, with `chunk`, `bucket` and packed arrays holding one entry per key."""

    def schema(self, array_cols: Sequence[str]) -> str:
        return ", ".join(
            ["chunk int", "bucket int", *(f"{name} binary" for name in array_cols)]
        )

    def sent(self, messages: pa.Table, destination_col: str) -> pa.Table:
        return messages

    def delivered(self, rows: DataFrame, destination_col: str) -> DataFrame:
        return rows

    def read(self, rows: pa.Table) -> pa.Table:
        return rows


class _RelayedExchange(NamedTuple):
    """Batches messages for adjacent destinations into one row, which the router's relay stages split up."""

    route: ShuffleRouter

    def schema(self, array_cols: Sequence[str]) -> str:
        return PAYLOAD_SCHEMA

    def sent(self, messages: pa.Table, destination_col: str) -> pa.Table:
        return self.route.pack(
            messages.append_column("stop", messages[destination_col])
        )

    def delivered(self, rows: DataFrame, destination_col: str) -> DataFrame:
        return self.route.delivered(rows).withColumnRenamed("stop", destination_col)

    def read(self, rows: pa.Table) -> pa.Table:
        # A chunk receives responses with two different schemas, or none at all if it has no windows.
        tables = (deserialize_payloads([payload]) for payload in rows["parcel"])
        return pa.concat_tables(
            [_RESPONSE_SCHEMA.empty_table(), *tables], promote_options="default"
        )


def _unpack_column(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return get_bytes_and_offsets(messages[column].combine_chunks().drop_null())[0].view(
        dtype
    )


def _build_responses(questions: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build one response per request, with one value for each requested key."""
    bounds = (
        get_bytes_and_offsets(questions["keys"].combine_chunks())[1]
        // np.uint32().itemsize
    )
    packed = {name: to_binary_array(values, bounds) for name, values in columns.items()}
    return pa.table(
        {"chunk": questions["chunk"], "bucket": questions["bucket"], **packed}
    )


def _build_frequency_requests(layout: _Layout, docs: pa.Table) -> pa.Table:
    # Keys are truncated to 32 bits because the bucket represents the high bits. Collisions only add a little sorting.
    chunk = _Chunk(docs, layout)
    keys, counts = count_unique(chunk.runs.keys)
    routing, bounds = chunk.addressed(keys)
    keys = keys.astype(np.uint32)
    counts = counts.clip(max=layout.hot_count).astype(np.uint16)
    return pa.table(
        routing
        | {
            "keys": to_binary_array(keys, bounds),
            "counts": to_binary_array(counts, bounds),
        }
    )


def _handle_frequency_requests(layout: _Layout, questions: pa.Table) -> pa.Table:
    indices = (
        pa.array(_unpack_column(questions, "keys", np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.bincount(indices, _unpack_column(questions, "counts", np.uint16))
    return _build_responses(
        questions,
        frequency=np.digitize(totals, [2, layout.hot_count]).astype(np.uint8)[indices],
    )


def _build_repeat_requests(
    layout: _Layout, docs: pa.Table, frequencies: pa.Table
) -> pa.Table:
    chunk = _Chunk(docs, layout)
    contexts = _Contexts(chunk, frequencies)
    routing, bounds = chunk.addressed(contexts.keys)
    data, offsets = get_bytes_and_offsets(contexts.texts)
    columns = {
        "keys": to_binary_array(contexts.keys.astype(np.uint32), bounds),
        "sizes": to_binary_array(
            contexts.runs.sizes[contexts.first_runs].astype(np.uint8), bounds
        ),
        "ids": to_binary_array(contexts.id_of_run[contexts.first_runs], bounds),
        "texts": to_binary_array(data, offsets[bounds]),
    }
    return pa.table(routing | columns)


def _find_repeated_windows(
    texts: pa.Array, keys: np.ndarray, ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context index and offset of each window that also occurs in a context with a smaller document id."""
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], sizes)
    context_indices = np.repeat(np.arange(len(texts)), sizes)
    order, lcp = sort_suffixes(data, suffixes, keys[context_indices], length)
    group_starts = np.flatnonzero(lcp < length)
    sorted_ids = ids[context_indices[order]]
    min_ids = np.repeat(
        np.minimum.reduceat(sorted_ids, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    repeated = order[sorted_ids > min_ids]
    return (
        context_indices[repeated],
        suffixes[repeated] - offsets[context_indices[repeated]],
    )


def _handle_repeat_requests(layout: _Layout, questions: pa.Table) -> pa.Table:
    """Return each context's range of repeated windows. They all overlap, so the range defines the bytes to remove."""
    sizes = _unpack_column(questions, "sizes", np.uint8)
    ids = _unpack_column(questions, "ids", np.int64)
    offsets = lengths_to_offsets(sizes.astype(np.int64) + layout.length - 1)
    encoded = to_binary_array(
        _unpack_column(questions, "texts", np.uint8), offsets
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()
    texts = encoded.dictionary
    keys = np.zeros(len(texts), np.uint32)
    min_ids = np.full(len(texts), _NO_ID)
    keys[indices] = _unpack_column(questions, "keys", np.uint32)
    np.minimum.at(min_ids, indices, ids)

    key_order = np.argsort(keys)
    key_counts = np.diff(find_run_starts(keys[key_order]), append=len(keys))
    candidates = key_order[np.repeat(key_counts > 1, key_counts)]
    key_counts = key_counts[key_counts > 1]
    bounds = lengths_to_offsets(key_counts)
    first = np.full(len(texts), 255)
    stop = np.zeros(len(texts), np.int64)
    for low, high in split_by_weight(
        key_counts * layout.seeds_per_window, 2 * _BATCH_SIZE
    ):
        batch = candidates[bounds[low] : bounds[high]]
        matches, positions = _find_repeated_windows(
            texts.take(batch), keys[batch], min_ids[batch], layout.length
        )
        np.minimum.at(first, batch[matches], positions)
        np.maximum.at(stop, batch[matches], positions + 1)

    is_duplicate = ids > min_ids[indices]
    first = np.where(is_duplicate, 0, first[indices])
    stop = np.where(is_duplicate, sizes, stop[indices])
    return _build_responses(
        questions, first=first.astype(np.uint8), end=stop.astype(np.uint8)
    )


def _remove_repeated_spans(
    layout: _Layout, docs: pa.Table, responses: pa.Table
) -> pa.Table:
    chunk = _Chunk(docs, layout)
    contexts = _Contexts(chunk, responses)
    first, stop = (
        _unpack_column(responses.sort_by("bucket"), name, np.uint8)[contexts.of_run]
        for name in ("first", "end")
    )
    # Responses apply to a context's earliest document in this chunk. In later documents the whole context is removed.
    is_duplicate = (
        contexts.id_of_run > contexts.id_of_run[contexts.first_runs][contexts.of_run]
    )
    first = np.where(is_duplicate, 0, first)
    stop = np.where(is_duplicate, contexts.runs.sizes, stop)
    starts = (contexts.runs.starts + first)[stop > 0]
    ends = (contexts.runs.starts + stop + layout.length - 1)[stop > 0]

    rows = chunk.row_at(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(chunk.data)
    )
    kept_bytes = chunk.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_lengths = np.bincount(rows, ends - starts, len(chunk.ids)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - chunk.offsets[rows], ends - chunk.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": chunk.docs["doc_id"],
            "copies": chunk.docs["copies"],
            "removed": to_list_array(
                spans, np.bincount(rows, minlength=len(chunk.ids))
            ),
            "kept": to_binary_array(
                kept_bytes, chunk.offsets - lengths_to_offsets(removed_lengths)
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    chunk_bytes: int = CHUNK_BYTES,
    hot_count: int = HOT_KEY_THRESHOLD,
    fan_out: int = MESSAGES_PER_SENDER,
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `removed` (the `start` and exclusive `end` of each maximal removed span, in UTF-8
    bytes) and `kept` (the remaining bytes) for every row. A span boundary may split a character. Substrings
    are matched against the original input and never cross documents. Null and empty texts have no bytes.
    Rows with the same id are not deduplicated against each other, and null ids sort last.
    Long texts are never split, other columns are ignored, and empty input returns no rows.
    `chunk_bytes`, `hot_count` and `fan_out` (the maximum number of rows a chunk, bucket or relay sends
    in one shuffle) tune the work per task and do not affect the result.
    """
    if not 8 <= length <= MAX_SORT_DEPTH or not 2 <= hot_count < 2**16:
        raise ValueError(
            f"The length must be 8 to {MAX_SORT_DEPTH} bytes, and the hot count 2 to 65,535."
        )
    if fan_out < 2:
        raise ValueError("The fan-out must be at least 2.")
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + length)).first()[0] or 0
    n_chunks = max(
        ceil(total_bytes / chunk_bytes),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    layout = _Layout(length, n_chunks, hot_count)
    router = ShuffleRouter(n_chunks, min(fan_out, ceil(sqrt(n_chunks))))
    exchange = _DirectExchange() if n_chunks <= fan_out else _RelayedExchange(router)
    # All three stages that read the chunks reuse this shuffle.
    chunks = (
        texts.selectExpr("*", f"int(pmod(xxhash64(doc_id, text), {n_chunks})) AS chunk")
        .repartition("chunk")
        .groupBy("chunk", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
    )

    def cogroup_with_chunks(
        responses: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = (
            chunks.toDF(*chunks.columns)
            .groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
        )
        return cogrouped.applyInArrow(
            lambda chunk_docs, rows: func(chunk_docs, exchange.read(rows)), schema
        )

    def process_requests(
        questions: DataFrame, handler: Callable, *array_cols: str
    ) -> DataFrame:
        buckets = exchange.delivered(questions, "bucket").groupBy("bucket")
        responses = buckets.applyInArrow(
            lambda rows: exchange.sent(handler(layout, exchange.read(rows)), "chunk"),
            exchange.schema(array_cols),
        )
        return exchange.delivered(responses, "chunk")

    requests = chunks.groupBy("chunk").applyInArrow(
        lambda chunk_docs: exchange.sent(
            _build_frequency_requests(layout, chunk_docs), "bucket"
        ),
        exchange.schema(["keys", "counts"]),
    )
    frequencies = process_requests(requests, _handle_frequency_requests, "frequency")
    requests = cogroup_with_chunks(
        frequencies,
        lambda chunk_docs, responses: exchange.sent(
            _build_repeat_requests(layout, chunk_docs, responses), "bucket"
        ),
        exchange.schema(["keys", "sizes", "ids", "texts"]),
    )
    repeats = process_requests(requests, _handle_repeat_requests, "first", "end")
    results = cogroup_with_chunks(
        frequencies.unionByName(repeats, allowMissingColumns=True),
        lambda chunk_docs, responses: _remove_repeated_spans(
            layout, chunk_docs, responses
        ),
        "doc_id long, copies long, removed array<struct<start: long, end: long>>, kept binary",
    )
    return results.select(
        "doc_id", "removed", "kept", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("col")
