"""Aggregation passes over sharded rows. Each pass advances any number of fits in one Spark job.

A pass is partitioned along two dimensions: rows are split into *shards* and fits are grouped into *lanes*. Each task
processes one lane on one shard and emits one serialized partial aggregate per fit. The partials are merged by tree
aggregation, and results derived from a total, such as a node's best split, are computed where the final merge runs.
With a single shard that is the task itself, so it can run a fit's remaining passes without waiting for a new job.
"""

import gc
import heapq
import io
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from types import FunctionType
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from galeray.functions.arrays import configure_malloc, find_run_starts
from galeray.sources.workspace import checkpointed

# Partials merged per fit at each tree level, and the element count at which the rest are collected to the driver.
FAN_IN, FETCHED_NUMBERS = 16, 2 << 20

# Maximum elements accumulated per task, and the minimum work that justifies a separate task.
TASK_NUMBERS, TASK_WORK = 16 << 20, 20_000_000

_FIRST_SHARED_OBJECT_ID = 50_000
_AGGREGATE_SCHEMA = StructType().add("fit", LongType()).add("packed", BinaryType())

# Column of rewritten tiles holding state that aggregation passes do not read.
_AUXILIARY_COLUMN = "aside"

Batches = Iterator[pa.RecordBatch]


def _unchanged(value: Any) -> Any:
    return value


class Cost(NamedTuple):
    """A fit's aggregate size in elements, and its work per pass (roughly rows times inputs scanned)."""

    size: int
    work: float


class Measure(NamedTuple):
    """A fit's request for one pass: apply `kernel` to each chunk, merge with `combine`, and finalise with `conclude`.

    `slices` optionally lists the only row store slices that the kernel reads. In a pass over extracts, the kernel
    reads the given `parts` of the extract for `design`.
    """

    kernel: Callable[[Any], np.ndarray]
    cost: Cost
    conclude: Callable[[np.ndarray], Any] = _unchanged
    combine: np.ufunc = np.add
    slices: tuple[int, ...] | None = None
    design: int = 0
    parts: tuple[int, ...] = ()


# A fit yields the aggregations for one pass at a time, receives their results, and finally returns its own result.
FitGenerator = Generator[Sequence[Measure], Sequence, Any]


def run_fits(
    fits: Sequence[FitGenerator], run_pass: Callable[[Sequence[Measure]], list]
) -> list:
    """Run fits to completion in shared passes, calling `run_pass` as many times as the longest fit needs."""
    results = [None] * len(fits)
    responses = dict.fromkeys(range(len(fits)))
    while True:
        requests = {}
        for fit_id, response in responses.items():
            try:
                requests[fit_id] = fits[fit_id].send(response)
            except StopIteration as stop:
                results[fit_id] = stop.value
        if not requests:
            return results
        pass_results = iter(
            run_pass(
                [
                    aggregation
                    for request in requests.values()
                    for aggregation in request
                ]
            )
        )
        responses = {
            fit_id: [next(pass_results) for _ in request]
            for fit_id, request in requests.items()
        }


def assign_lanes(costs: Sequence[Cost], shards: int, cores: int) -> list[list[int]]:
    """Load-balance fits across enough lanes to use the cores the shards leave idle and to bound per-task memory."""
    max_useful_lanes = int(sum(cost.work for cost in costs) / shards / TASK_WORK)
    num_lanes = max(
        min(ceil(cores / shards), max_useful_lanes),
        ceil(sum(cost.size for cost in costs) / TASK_NUMBERS),
        1,
    )
    open_lanes = [(0.0, 0, []) for _ in range(num_lanes)]
    full_lanes = []
    for fit in sorted(range(len(costs)), key=lambda fit: -costs[fit].work):
        work, size, lane = heapq.heappop(open_lanes) if open_lanes else (0.0, 0, [])
        work, size, lane = work + costs[fit].work, size + costs[fit].size, [*lane, fit]
        heapq.heappush(
            open_lanes if size < TASK_NUMBERS else full_lanes, (work, size, lane)
        )
    return [sorted(lane) for _, _, lane in (*full_lanes, *open_lanes) if lane]


class _CodeCachingPickler(cloudpickle.CloudPickler):
    """Caches this package's pickled classes and functions in `code`, since re-pickling them slows short passes."""

    def __init__(self, file: io.BytesIO, code: dict[object, bytes]) -> None:
        super().__init__(file)
        self._code = code

    def reducer_override(self, value: object) -> Any:
        is_code = (
            isinstance(value, type | FunctionType) and "<" not in value.__qualname__
        )
        if not (is_code and str(value.__module__).startswith(__package__)):
            return super().reducer_override(value)
        if value not in self._code:
            self._code[value] = cloudpickle.dumps(value)
        return pickle.loads, (self._code[value],)


class Courier:
    """Broadcasts values that contain functions or classes to a session's tasks."""

    def __init__(self, spark: SparkSession) -> None:
        self._context, self._code = spark.sparkContext, {}

    @contextmanager
    def sent(self, value: object) -> Iterator[Callable[[], Any]]:
        """Broadcast `value` and yield a function that loads it in a task. The broadcast is destroyed on exit."""
        _CodeCachingPickler(buffer := io.BytesIO(), self._code).dump(value)
        handle = self._context.broadcast(buffer.getvalue())
        try:
            yield partial(_received, handle)
        finally:
            handle.destroy()


def _received(handle: Broadcast) -> Any:
    configure_malloc()
    # Workers run GC after every task. Freeze loaded modules, since scanning them takes longer than a short task.
    if len(gc.get_objects()) > _FIRST_SHARED_OBJECT_ID:
        gc.freeze()
    return pickle.loads(handle.value)


def _downcast_sums(sums: np.ndarray) -> tuple[Sequence[np.ndarray], np.dtype]:
    """Downcast integer aggregates for transfer. Each plane gets its own dtype, since counts are smaller than sums."""
    if sums.dtype != np.int64 or sums.ndim < 2:
        return sums, sums.dtype
    bounds = (min(plane.min(initial=0), ~plane.max(initial=0)) for plane in sums)
    return [
        plane.astype(np.min_scalar_type(bound))
        for plane, bound in zip(sums, bounds, strict=True)
    ], sums.dtype


def _merge_partials(aggregation: Measure, partials: Iterable[bytes]) -> np.ndarray:
    total = None
    for planes, dtype in map(pickle.loads, partials):
        sums = np.array(planes, dtype)
        total = sums if total is None else aggregation.combine(total, sums, out=total)
    return total


def _packed(value: object) -> pa.Array:
    return pa.array([pickle.dumps(value, pickle.HIGHEST_PROTOCOL)], pa.binary())


def _to_record_batch(fit: int, value: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"fit": pa.array([fit], pa.int64()), "packed": _packed(value)}
    )


def _serialize_aggregate(
    fit: int, aggregation: Measure, sums: np.ndarray, is_total: bool
) -> pa.RecordBatch:
    return _to_record_batch(
        fit, aggregation.conclude(sums) if is_total else _downcast_sums(sums)
    )


def _group_by_fit(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["fit"].to_pylist(), batch["packed"], strict=True)
    )
    return (
        (fit, (payload.as_buffer() for _, payload in group))
        for fit, group in groupby(rows, itemgetter(0))
    )


def _visits(
    unpack: Callable, lanes: Sequence[Sequence[int]], batches: Batches
) -> Iterator[tuple[int, int, Any]]:
    """Yield (lane, fit, chunk) for every lane in a task, every fit in that lane and every chunk of rows."""
    for batch in batches:
        lane_ids = batch["lane"].to_numpy()
        for start, stop in pairwise([*find_run_starts(lane_ids), len(lane_ids)]):
            lane = int(lane_ids[start])
            yield from (
                (lane, *fit_chunk)
                for fit_chunk in unpack(batch[start:stop], lanes[lane])
            )


def _measure(
    visits: Callable, receive: Callable, is_total: bool, batches: Batches
) -> Batches:
    aggregations, totals = receive(), {}
    for _, fit, chunk in visits(batches):
        sums = aggregations[fit].kernel(chunk)
        totals[fit] = (
            aggregations[fit].combine(totals[fit], sums) if fit in totals else sums
        )
    return (
        _serialize_aggregate(fit, aggregations[fit], totals.pop(fit), is_total)
        for fit in sorted(totals)
    )


def _add_up(receive: Callable, is_total: bool, batches: Batches) -> Batches:
    aggregations = receive()
    return (
        _serialize_aggregate(
            fit,
            aggregations[fit],
            _merge_partials(aggregations[fit], partials),
            is_total,
        )
        for fit, partials in _group_by_fit(batches)
    )


def _totals_of(portions: Sequence, measures: Sequence[Measure]) -> list:
    return [
        aggregation.conclude(
            reduce(aggregation.combine, map(aggregation.kernel, portions))
        )
        for aggregation in measures
    ]


def _advance_in_task(visits: Callable, receive: Callable, batches: Batches) -> Batches:
    fit_factories = receive()
    for fit, group in groupby(
        sorted(visits(batches), key=itemgetter(1)), itemgetter(1)
    ):
        yield _to_record_batch(
            fit,
            *run_fits(
                [fit_factories[fit]()],
                partial(_totals_of, [chunk for *_, chunk in group]),
            ),
        )


def _emit(visits: Callable, receive: Callable, batches: Batches) -> Batches:
    map_fns = receive()
    return (batch for _, fit, chunk in visits(batches) for batch in map_fns[fit](chunk))


def _rewrite(visits: Callable, receive: Callable, batches: Batches) -> Batches:
    update_fns = receive()
    for lane, fit, chunk in visits(batches):
        state, auxiliary_state = update_fns[fit](chunk)
        yield _to_record_batch(fit, state).add_column(0, "lane", [lane]).append_column(
            _AUXILIARY_COLUMN, _packed(auxiliary_state)
        )


def _own_states(
    batch: pa.RecordBatch, fits: Sequence[int]
) -> Iterator[tuple[int, Any]]:
    columns = [
        batch[name]
        for name in ("packed", _AUXILIARY_COLUMN)
        if name in batch.column_names
    ]
    for fit, *payloads in zip(batch["fit"].to_pylist(), *columns, strict=True):
        yield fit, [pickle.loads(payload.as_buffer()) for payload in payloads]


@dataclass(frozen=True)
class Tiles:
    """A DataFrame with one partition per `lane` and shard.

    `unpack` takes a record batch and the fits in its lane, and yields a (fit, chunk) pair for each chunk a fit reads.
    `for_passes` can rebind the rows to a different Spark configuration for aggregation passes.
    """

    rows: DataFrame
    shards: int
    lanes: Sequence[Sequence[int]]
    unpack: Callable[[pa.RecordBatch, Sequence[int]], Iterator[tuple[int, Any]]]
    courier: Courier
    for_passes: Callable[[DataFrame], DataFrame] = _unchanged

    @property
    def _visits(self) -> Callable:
        return partial(_visits, self.unpack, self.lanes)

    @cached_property
    def _measured(self) -> DataFrame:
        return self.for_passes(
            self.rows.drop(_AUXILIARY_COLUMN)
            if self.unpack is _own_states
            else self.rows
        )

    def totals(self, measures: Sequence[Measure]) -> list:
        """Run one pass and return the finalised result of each fit's aggregation."""
        spark = self.rows.sparkSession
        total_size = sum(aggregation.cost.size for aggregation in measures)
        with self.courier.sent(measures) as receive:
            num_partials = self.shards
            aggregates_df = self._measured.mapInArrow(
                partial(_measure, self._visits, receive, num_partials == 1),
                _AGGREGATE_SCHEMA,
            )
            while num_partials > 1 and num_partials * total_size > FETCHED_NUMBERS:
                merge_group = F.floor(F.spark_partition_id() % num_partials / FAN_IN)
                num_partials = ceil(num_partials / FAN_IN)
                num_fit_buckets = min(
                    len(measures),
                    max(
                        len(self.lanes),
                        spark.sparkContext.defaultParallelism // num_partials,
                    ),
                )
                keyed_df = aggregates_df.withColumn(
                    "task",
                    (F.col("fit") % num_fit_buckets * num_partials + merge_group).cast(
                        "int"
                    ),
                )
                sorted_df = keyed_df.repartitionById(
                    num_fit_buckets * num_partials, "task"
                ).sortWithinPartitions("fit")
                aggregates_df = sorted_df.mapInArrow(
                    partial(_add_up, receive, num_partials == 1), _AGGREGATE_SCHEMA
                )
            collected = _group_by_fit(
                aggregates_df.toArrow().sort_by("fit").to_batches()
            )
        if num_partials == 1:
            return [pickle.loads(next(payloads)) for _, payloads in collected]
        return [
            measures[fit].conclude(_merge_partials(measures[fit], payloads))
            for fit, payloads in collected
        ]

    def run(
        self,
        fit_factories: Sequence[Callable[[], FitGenerator]],
        run_pass: Callable | None = None,
    ) -> list:
        """Create each fit and run it to completion with `run_fits`. Results must be plain arrays."""
        if self.shards > 1:
            return run_fits(
                [factory() for factory in fit_factories], run_pass or self.totals
            )
        with self.courier.sent(fit_factories) as receive:
            results = self._measured.mapInArrow(
                partial(_advance_in_task, self._visits, receive), _AGGREGATE_SCHEMA
            ).toArrow()
        return list(map(pickle.loads, results.sort_by("fit")["packed"].to_pylist()))

    def emitted(
        self,
        map_fns: Sequence[Callable[[Any], Batches]],
        schema: str,
        transform: Callable = _unchanged,
    ) -> DataFrame:
        """Map each fit's function over its chunks, apply `transform` to the output, and checkpoint the result."""
        with self.courier.sent(map_fns) as receive:
            return checkpointed(
                transform(
                    self.rows.mapInArrow(partial(_emit, self._visits, receive), schema)
                )
            )

    def rewritten(self, update_fns: Sequence[Callable[[Any], tuple]]) -> "Tiles":
        """Return checkpointed tiles of per-fit chunks, each a (state, auxiliary state) pair from the fit's function.

        Aggregation passes read only the state. The auxiliary state is kept for `emitted` and `rewritten`.
        """
        schema = f"lane long, fit long, packed binary, {_AUXILIARY_COLUMN} binary"
        with self.courier.sent(update_fns) as receive:
            states_df = self.rows.mapInArrow(
                partial(_rewrite, self._visits, receive), schema
            )
            return replace(self, rows=checkpointed(states_df), unpack=_own_states)
