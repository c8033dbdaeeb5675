"""A single packed copy of the feature rows, shared by all scenarios, folds and model families through row masks.

Values are stored raw, including missing values. Each fit filters rows by subset and date and applies its own
preprocessing inside the task, so storage does not grow with the number of designs.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, lru_cache, partial, reduce
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeray.domain import TARGET
from galeray.functions.arrays import splitmix64
from galeray.functions.matrices import to_matrix
from galeray.functions.memory import with_memory_release
from galeray.models.passes import Batches, Cost, Courier, Measure, Tiles, assign_lanes
from galeray.models.preprocessing import FeatureTable
from galeray.operators.scenarios import Subset
from galeray.session import rebind_to_session, fork_session
from galeray.sources.workspace import CLEANUP_SETTING, cached, checkpointed

SEED = 42

# Shards hold up to SHARD_ROWS rows until there is one per core, and never more than MOST_SHARD_ROWS.
# A task processes its shard in chunks of PORTION_ROWS.
SHARD_ROWS = 20_000
MOST_SHARD_ROWS = 1 << 19
PORTION_ROWS = 1 << 16

# Rows are hash-bucketed by `line_id` into this many slices, which can be read independently.
SLICES = 10

# Passes control their own partitioning, need whole chunks per Arrow batch, and run too often to keep shuffle files.
_PASS_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
    CLEANUP_SETTING: "true",
}


def hash_line_ids(lines: np.ndarray) -> np.ndarray:
    """Hash each row's `line_id`. All random draws for the row are derived from this hash."""
    return splitmix64(lines.astype(np.uint64) + SEED)


def slices_of(lines: np.ndarray) -> np.ndarray:
    """Return the slice index of each row."""
    return (hash_line_ids(lines) % SLICES).astype(np.intp)


def shard_count(rows: int, designs: int, cores: int) -> int:
    """Choose the number of shards for a store. Designs can run on separate cores, and shards use the remainder."""
    if rows > cores * MOST_SHARD_ROWS:
        # Use a multiple of the core count so that no core is idle at the end of a pass.
        return cores * ceil(rows / (cores * MOST_SHARD_ROWS))
    return max(min(ceil(rows / SHARD_ROWS), max(cores, 2)), cores // designs, 1)


class RecordChunk:
    """A chunk of records that a task processes at one time."""

    def __init__(self, records: np.ndarray) -> None:
        self.records = records
        self._prepared = lru_cache(maxsize=2)(lambda transform: transform(records))

    def shared(self, transform: Callable[[np.ndarray], Any]) -> Any:
        """Apply `transform` to the records, caching the result for consecutive fits that use the same function."""
        return self._prepared(transform)


def _pack(record: np.dtype, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        records = np.zeros(len(batch), record)
        for name in record.names:
            records[name] = (
                to_matrix(batch[name])
                if record[name].shape
                else batch[name].to_numpy(zero_copy_only=False)
            )
        slice_ids = slices_of(records["line_id"])
        payloads = [
            records.take(np.flatnonzero(slice_ids == slice_id)).tobytes()
            for slice_id in range(SLICES)
        ]
        yield pa.record_batch({"slice": np.arange(SLICES), "cells": payloads})


def _iter_chunks(
    record: np.dtype, batch: pa.RecordBatch, fits: Sequence[int]
) -> Iterator[tuple[int, RecordChunk]]:
    records = np.frombuffer(
        b"".join(payload.as_buffer() for payload in batch["cells"]), record
    )
    for start in range(0, max(len(records), 1), PORTION_ROWS):
        chunk = RecordChunk(records[start : start + PORTION_ROWS])
        yield from ((fit, chunk) for fit in fits)


class RowStore:
    """A feature table stored as sharded binary records, with a membership flag for each of `subsets`."""

    def __init__(
        self, table: FeatureTable, subsets: Sequence[Subset], designs: int
    ) -> None:
        self.spark = table.rows.sparkSession
        self.table = table
        self.subsets = list(subsets)
        self.cores = self.spark.sparkContext.defaultParallelism
        self.shards = shard_count(table.rows.count(), designs, self.cores)

        fields = {
            ("line_id", "i8"): F.col("line_id"),
            ("target", "f8"): F.col(TARGET),
            ("numbers", "f8", (len(table.numeric),)): F.col("numbers"),
            ("codes", "i4", (len(table.categorical),)): F.col("codes"),
            ("day", "i4"): F.unix_date("date"),
            ("subsets", "?", (len(subsets),)): F.array(
                *(subset.holds() for subset in subsets)
            ),
        }
        record_dtype = np.dtype(list(fields), align=True)
        columns = (column.alias(name) for (name, *_), column in fields.items())
        encoded_df = table.vocabulary.with_codes(table.rows).select(*columns)
        sharded_df = encoded_df.filter(
            "day IS NOT NULL AND array_contains(subsets, true)"
        ).repartition(self.shards, "line_id")
        packed_df = checkpointed(
            sharded_df.mapInArrow(
                with_memory_release(partial(_pack, record_dtype)),
                "slice long, cells binary",
            )
        )
        self._rows = rebind_to_session(
            fork_session(self.spark, _PASS_SETTINGS), packed_df
        )
        self.courier = Courier(self.spark)
        self._unpack = partial(_iter_chunks, record_dtype)
        self._copies = {}

    def cached(self) -> AbstractContextManager:
        """Return a context manager that caches the records on the executors."""
        return cached(self._rows)

    @cached_property
    def _row_session(self) -> SparkSession:
        return fork_session(
            self.spark,
            _PASS_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
        )

    def row_by_row(self, rows: DataFrame) -> DataFrame:
        """Use single-row Arrow batches for rows that each hold a whole chunk, so Spark reuses one small buffer."""
        return rebind_to_session(self._row_session, rows)

    def tiles(
        self, costs: Sequence[Cost], slices: frozenset[int] = frozenset(range(SLICES))
    ) -> Tiles:
        """Build tiles for fits with the given costs. All lanes read the same stored shards, avoiding a shuffle."""
        lanes = assign_lanes(costs, self.shards, self.cores)
        if (len(lanes), slices) not in self._copies:
            filtered_df = (
                self._rows
                if len(slices) == SLICES
                else self._rows.filter(F.col("slice").isin(*slices))
            )
            lane_dfs = (
                filtered_df.selectExpr(f"{lane} AS lane", "cells")
                for lane in range(len(lanes))
            )
            self._copies[len(lanes), slices] = reduce(DataFrame.union, lane_dfs)
        return Tiles(
            self._copies[len(lanes), slices],
            self.shards,
            lanes,
            self._unpack,
            self.courier,
        )

    def totals(self, measures: Sequence[Measure]) -> list:
        """Run one pass and return the finalised result of each aggregation."""
        slices = frozenset().union(
            *(aggregation.slices or range(SLICES) for aggregation in measures)
        )
        return self.tiles(
            [aggregation.cost for aggregation in measures], slices
        ).totals(measures)
