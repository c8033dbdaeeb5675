"""Exact medians of many features over several row subsets, in bounded memory.

Spark's `median` collects all of a group's values in one task. Instead, each pass here builds an
equal-width histogram and narrows the search to the bucket that contains the median, so 100x the
rows costs about one extra pass. Tasks pre-aggregate whole Arrow batches, which is several times
faster than exploding every value for every subset, and Spark merges the partial aggregates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.functions.arrays import blocked_transpose, find_run_starts
from galeray.functions.matrices import to_matrix
from galeray.functions.memory import with_memory_release

BUCKETS = 128

# In a bracket with at most this many values, each distinct value gets its own bucket, which resolves the median.
EXACT_VALUES_THRESHOLD = 8_192

# Approximate number of values a task aggregates at a time. Each chunk emits one row per series and bucket.
VALUES_PER_CHUNK = 4 << 20

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_500


@dataclass(frozen=True)
class FeatureSummary:
    """Summary statistics of one feature's non-null values in one row subset."""

    count: int
    mean: float
    variance: float
    low: float
    median: float
    high: float


@dataclass(frozen=True)
class _MedianBracket:
    """An interval of `size` values, out of `total`, that contains the one or two middle values."""

    low: float
    high: float
    size: int
    total: int

    @property
    def is_settled(self) -> bool:
        return self.low == self.high or self.size == 2 - self.total % 2


_Chunk = Sequence[tuple[np.ndarray, np.ndarray]]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    """Yield chunks of consecutive batches as (values, memberships) pairs in column-major layout."""
    chunk = []
    for batch in filter(len, batches):
        chunk.append(
            (
                blocked_transpose(to_matrix(batch["values"])),
                blocked_transpose(to_matrix(batch["memberships"])),
            )
        )
        if sum(values.size for values, _ in chunk) >= VALUES_PER_CHUNK:
            yield chunk
            chunk.clear()
    if chunk:
        yield chunk


def _iter_series(chunk: _Chunk) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the series ID and non-null values of each (feature, row subset) pair."""
    features, memberships = zip(*chunk, strict=True)
    subset_rows = [np.flatnonzero(mask) for mask in np.hstack(memberships)]
    for position, column in enumerate(map(np.concatenate, zip(*features, strict=True))):
        has_nulls = np.isnan(column).any()
        for subset_index, values in enumerate(map(column.take, subset_rows)):
            if len(
                non_null := values.compress(~np.isnan(values)) if has_nulls else values
            ):
                yield position * len(subset_rows) + subset_index, non_null


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        if stats := [
            (series, len(x), x.min(), x.max(), x.mean(), x.var())
            for series, x in _iter_series(chunk)
        ]:
            names = ["series", "size", "low", "high", "mean", "variance"]
            yield pa.record_batch(list(zip(*stats, strict=True)), names)


def _compute_histograms(
    brackets: Mapping[int, _MedianBracket],
    buckets: int,
    few_values: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the count, min and max of each bucket. Values below the bracket go into an underflow bucket."""
    for chunk in _iter_chunks(batches):
        parts = []
        for series, values in _iter_series(chunk):
            if not (bracket := brackets.get(series)):
                continue
            if below_count := np.count_nonzero(is_below := values < bracket.low):
                parts.append(
                    ([series], [-np.inf], [below_count], [-np.inf], [bracket.low])
                )
            if len(
                values := np.sort(values.compress(~is_below & (values <= bracket.high)))
            ):
                bucket_indices = np.floor(
                    (values - bracket.low) / (bracket.high - bracket.low) * buckets
                )
                bucket_keys = values if bracket.size <= few_values else bucket_indices
                starts = find_run_starts(bucket_keys)
                ends = np.append(starts[1:], len(values))
                lows, highs = values[starts], values[ends - 1]
                parts.append(
                    (
                        np.full(len(ends), series),
                        bucket_keys[starts],
                        ends - starts,
                        lows,
                        highs,
                    )
                )
        if parts:
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            yield pa.record_batch(columns, ["series", "bucket", "size", "low", "high"])


def _narrow_brackets(
    df: DataFrame, brackets: Mapping[int, _MedianBracket], buckets: int, few_values: int
) -> dict[int, _MedianBracket]:
    """Narrow the median bracket of each series with one histogram pass."""
    totals = ", ".join(
        f"{brackets[series].total if series in brackets else 0}L"
        for series in range(max(brackets) + 1)
    )
    median_buckets = (
        df.mapInArrow(
            with_memory_release(
                partial(_compute_histograms, brackets, buckets, few_values)
            ),
            "series bigint, bucket double, size bigint, low double, high double",
        )
        .groupBy("series", "bucket")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
        .selectExpr("*", f"array({totals})[series] AS total")
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY series ORDER BY bucket) AS through"
        )
        .filter("through >= (total + 1) DIV 2 AND through - size <= total DIV 2")
    )
    narrowed = {}
    for row in sorted(median_buckets.collect(), key=lambda row: row.bucket):
        if lower := narrowed.get(row.series):
            # The two middle values straddle a bucket boundary: the max of one bucket and the min of the next.
            narrowed[row.series] = _MedianBracket(lower.high, row.low, 2, row.total)
        else:
            narrowed[row.series] = _MedianBracket(
                row.low, row.high, row.size, row.total
            )
    return narrowed


def summarize(
    df: DataFrame,
    values: Column,
    row_filters: Sequence[Column],
    buckets: int = BUCKETS,
    few_values: int = EXACT_VALUES_THRESHOLD,
) -> list[dict[int, FeatureSummary]]:
    """Return summary statistics for each row filter, keyed by position in the `values` array.

    Positions with no non-null values are omitted. All filters share the same passes. `df` is
    scanned once per pass, so it should be materialized.
    """
    memberships = F.array(*(predicate.eqNullSafe(True) for predicate in row_filters))
    input_df = df.select(memberships.alias("memberships"), values.alias("values"))
    input_df = input_df.filter("array_contains(memberships, true)")
    mean_sql = "sum(size * mean) / sum(size)"
    # Between-chunk sum of squares, computed from covariances so that a large offset causes no loss of precision.
    between_ss_sql = f"count(*) * (covar_pop(size * mean, mean) - {mean_sql} * covar_pop(size, mean))"
    moments = (
        input_df.mapInArrow(
            with_memory_release(_compute_moments),
            "series bigint, size bigint, low double, high double, mean double, variance double",
        )
        .groupBy("series")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
            F.expr(f"{mean_sql} AS mean"),
            F.expr(
                f"greatest(sum(size * variance) + {between_ss_sql}, 0) / sum(size) AS variance"
            ),
        )
        .collect()
    )
    brackets = {
        row.series: _MedianBracket(row.low, row.high, row.size, row.size)
        for row in moments
    }
    while unresolved := {
        series: bracket
        for series, bracket in brackets.items()
        if not bracket.is_settled
    }:
        brackets |= _narrow_brackets(input_df, unresolved, buckets, few_values)

    summaries = [{} for _ in row_filters]
    for row in moments:
        position, subset_index = divmod(row.series, len(row_filters))
        median = (brackets[row.series].low + brackets[row.series].high) / 2
        summaries[subset_index][position] = FeatureSummary(
            row.size, row.mean, row.variance, row.low, median, row.high
        )
    return summaries


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute `n` and `approx_median` for each column in a single pass, omitting all-null columns."""
    exploded = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    return (
        exploded.filter("value IS NOT NULL")
        .groupBy("position")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(double(value), 0.5, {accuracy}) AS approx_median"
            ),
        )
        .selectExpr(
            f"array({', '.join(map(repr, columns))})[position] AS feature",
            "n",
            "approx_median",
        )
    )
