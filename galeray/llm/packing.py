"""Pack documents into training sequences using minimum bin slack bin packing.

Each document fills as many full windows as possible, and its remainder is added to a pool. Each
remaining window takes the longest piece in the pool, followed by the multiset of lengths that brings
it closest to capacity, found by subset-sum dynamic programming on a bitset.

A pool of a few thousand pieces is enough to fill nearly every window exactly, so each task packs
its own partition with bounded memory and tokens are never shuffled.
"""

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from galeray.llm.batches import rebatch_by_text_size
from galeray.llm.corpus import select_id_and_text, with_small_arrow_batches
from galeray.llm.tokens import TOKEN_DTYPE, TextEncoder

POOL_TOKENS = 8 << 20
_SEQUENCES_PER_BATCH = 256
_BYTES_PER_TOKEN = TOKEN_DTYPE.itemsize

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"token_ids": pa.binary()}
)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many of each length to select to maximize the total without exceeding `capacity`.

    `length_counts` holds (length, count) pairs. Earlier pairs are preferred, and iteration stops as soon
    as the capacity can be met exactly. Bit `t` of the bitset is set if a total of `t` is reachable.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, count in length_counts:
        steps.append((length, reachable))
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining:
            taken = min(chunk_size, remaining)
            reachable |= (reachable << taken * length) & capacity_mask
            remaining = remaining - taken
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _BYTES_PER_TOKEN

    def part(self, start: int, length: int) -> "Piece":
        """Return a slice of up to `length` tokens, beginning at index `start` of this piece."""
        ids = self.token_ids[
            start * _BYTES_PER_TOKEN : (start + length) * _BYTES_PER_TOKEN
        ]
        return self._replace(start=self.start + start, token_ids=ids)


class _PiecePool:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self) -> None:
        self.tokens = 0
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)
        self.tokens += piece.length

    def _take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        self.tokens -= length
        return self._pieces[length].pop()

    def fill(self, window: int, max_slack: int) -> list[Piece]:
        """Remove and return the pieces for one window."""
        pieces = [self._take(self._lengths[-1])]
        capacity = window - pieces[0].length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, capacity)]
        )
        selected = solve_subset_sum(
            ((length, len(self._pieces[length])) for length in candidate_lengths),
            capacity,
        )
        pieces += [self._take(length) for length in selected.elements()]
        slack = capacity - sum(selected.elements())
        if slack > max_slack and self.tokens:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self.add(longest.part(slack, window))
        return pieces


def pack_sequences(
    documents: Iterable[Piece], window: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each window. Only the last window may have more than `max_slack` unused tokens."""
    pool = _PiecePool()
    for document in documents:
        for start in range(0, document.length, window):
            piece = document.part(start, window)
            if piece.length == window:
                yield [piece]
            else:
                pool.add(piece)
        if pool.tokens >= POOL_TOKENS:
            while pool.tokens >= window:
                yield pool.fill(window, max_slack)
    while pool.tokens:
        yield pool.fill(window, max_slack)


def _tokenize_documents(
    sent: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    encoder = TextEncoder(*sent.value)
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            yield Piece(doc_id, 0, len(token_ids) + 1, token_ids.tobytes() + end_bytes)


def _pack_partition(
    sent: Broadcast,
    window: int,
    end_id: int,
    max_slack: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequences = pack_sequences(
        _tokenize_documents(sent, end_id, batches), window, max_slack
    )
    for group in batched(
        enumerate(sequences, start=TaskContext.get().partitionId() << 32),
        _SEQUENCES_PER_BATCH,
    ):
        rows = []
        for sequence_id, pieces in group:
            offset = 0
            for piece in pieces:
                rows.append(
                    {
                        **piece._asdict(),
                        "length": piece.length,
                        "sequence_id": sequence_id,
                        "offset": offset,
                    }
                )
                offset += piece.length
        yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int, max_slack: int = 20
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the ids into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start` (its token offset in the document), `length`,
    `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` in the sequence and `token_ids`,
    as little-endian unsigned 32-bit integers. Each token belongs to exactly one piece.

    Documents are split at multiples of the window size, and elsewhere only if whole pieces would leave
    more than `max_slack` tokens of a sequence unused, e.g. when many share a length that packs poorly.
    A null or empty text yields only `end_id`. Every row is packed, including duplicates and null ids.
    Long texts are tokenized in full and span multiple sequences. Among pieces of equal length, the one
    read last is placed first. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the cache of encoded words is reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    # Sort so that a partition recomputed after a failure produces identical sequences.
    sorted_docs = select_id_and_text(
        with_small_arrow_batches(docs)
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        partial(_pack_partition, tokenizer_broadcast, window, end_id, max_slack),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def build_padded_sequences(
    pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, piece `offsets`, `n_tokens`, and `token_ids` padded to `window`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.col("pieces.offset").alias("offsets"),
            "n_tokens",
            F.rpad(
                concatenated_ids,
                window * _BYTES_PER_TOKEN,
                F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
            ).alias("token_ids"),
        )
    )
