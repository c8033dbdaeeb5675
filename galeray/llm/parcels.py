"""Shuffle large numbers of small records as a few compressed rows.

A payload (column `parcel`) is a serialized Arrow table of one task's records for one destination bucket (column
`stop`). A direct shuffle would need tasks times buckets payloads, which shrink as the data grows. Instead, a task
packs its records into at most `fan_out` payloads, each for a range of buckets, and relay stages repack them into
progressively narrower ranges, as in a butterfly network.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from galeray.functions.arrays import find_run_starts

PAYLOAD_SCHEMA = "stop int, parcel binary"
FAN_OUT = 1024

# A task flushes its buffered records once they reach this many bytes.
MAX_BUFFERED_BYTES = 4 << 20


def _serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def deserialize_payloads(payloads: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more payloads into a single table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads
    )


def _packed(records: pa.Table, span: int) -> pa.Table:
    """Build one payload per range of `span` buckets. A content hash selects the relay, so retries are deterministic."""
    range_ids = records["stop"].to_numpy() // span
    order = np.argsort(range_ids, kind="stable")
    starts = find_run_starts(range_ids[order])
    sorted_records = records.take(order)
    payloads = [
        _serialize_records(sorted_records[start:end])
        for start, end in pairwise([*starts, len(order)])
    ]
    relay_offsets = np.fromiter(
        (xxhash.xxh3_64_intdigest(payload) % span for payload in payloads), np.int32
    )
    buckets = pa.array(range_ids[order[starts]] * span + relay_offsets, pa.int32())
    return pa.table({"stop": buckets, "parcel": pa.array(payloads, pa.binary())})


def _relay_payloads(payloads: DataFrame, span: int) -> DataFrame:
    # Sort each relay's payloads so that repacking does not depend on arrival order.
    grouped = payloads.groupBy("stop")
    return grouped.applyInArrow(
        lambda group: _packed(deserialize_payloads(group["parcel"].sort()), span),
        PAYLOAD_SCHEMA,
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes each record to one of `stops` buckets, as specified by its `stop` column."""

    stops: int
    fan_out: int = FAN_OUT

    @property
    def _spans(self) -> list[int]:
        """The number of buckets a payload covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.stops:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def stops_of(self, keys: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket, preserving the order of the unsigned hashes."""
        return ((keys.view(np.uint64) >> 32) * np.uint64(self.stops) >> 32).astype(
            np.int32
        )

    def pack(self, records: pa.Table) -> pa.Table:
        """Pack all records into at most `fan_out` rows with schema `PAYLOAD_SCHEMA`."""
        return _packed(records, self._spans[0])

    def post(self, tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Pack a task's stream of records, about `MAX_BUFFERED_BYTES` at a time."""
        buffer, buffered_bytes = [], 0
        for records in tables:
            buffer.append(records)
            if (
                buffered_bytes := buffered_bytes + records.nbytes
            ) >= MAX_BUFFERED_BYTES:
                yield from self.pack(pa.concat_tables(buffer)).to_batches()
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self.pack(pa.concat_tables(buffer)).to_batches()

    def delivered(self, payloads: DataFrame) -> DataFrame:
        """Run the relay stages so that each payload contains only the records for its own `stop`."""
        for span in self._spans[1:]:
            payloads = _relay_payloads(payloads, span)
        return payloads
