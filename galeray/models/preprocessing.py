"""Impute and encode feature rows as numeric model inputs, using statistics from the training rows only."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise
from math import sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, TARGET
from galeray.errors import InputError
from galeray.functions.arrays import bins_of, blocked_transpose, chunk_slices
from galeray.functions.parsing import quoted
from galeray.models.vocabulary import Vocabulary
from galeray.operators.features import LARGEST_FEATURE_SET, resolve_feature_set
from galeray.operators.medians import FeatureSummary, summarize
from galeray.operators.scenarios import WHOLE_FLEET, Subset
from galeray.session import run_concurrently
from galeray.sources.workspace import checkpointed

ROW_COLUMNS = ("line_id", *ASSET_MONTH, TARGET)

# A block cannot have more categories per feature than rows, so this bounds the size of its dense matrix.
BLOCK_ROWS = 512


@dataclass(frozen=True)
class FeatureTable:
    """Feature rows, materialised once and reused across training passes. `line_id` must be unique.

    Numeric features are packed into a single array column, `numbers`. This keeps downstream query plans
    narrow, which makes them much faster to optimise and compile than plans with eighty columns.
    """

    rows: DataFrame
    numeric: Sequence[str]
    categorical: Sequence[str]
    vocabulary: Vocabulary

    @classmethod
    def store(
        cls, features_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> "FeatureTable":
        """Checkpoint a panel with features. Subsets can filter on its categorical features and `extra_columns`."""
        numeric, categorical = resolve_feature_set(
            LARGEST_FEATURE_SET, features_df.columns
        )
        columns = map(
            quoted, dict.fromkeys([*ROW_COLUMNS, *categorical, *extra_columns])
        )
        numbers_expr = f"CAST(array({', '.join(numeric)}) AS array<double>) AS numbers"
        projected_df = features_df.selectExpr(*columns, numbers_expr)
        jobs = partial(checkpointed, projected_df), partial(
            Vocabulary.of, features_df, categorical
        )
        checkpointed_df, vocabulary = run_concurrently(features_df.sparkSession, jobs)
        return cls(checkpointed_df, numeric, categorical, vocabulary)

    def features_of(self, feature_spec: str) -> tuple[list[str], list[str]]:
        """Return the numeric and categorical features of a feature set, each sorted by name."""
        return resolve_feature_set(feature_spec, [*self.numeric, *self.categorical])


@dataclass(frozen=True)
class TrainingRows:
    """Selects the labelled rows of a panel subset, up to and including `last_day`."""

    last_day: date
    subset: Subset = WHOLE_FLEET

    def predicate(self) -> Column:
        return (
            F.expr(f"date <= DATE'{self.last_day}' AND {TARGET} IS NOT NULL")
            & self.subset.holds()
        )


@dataclass(frozen=True)
class NumericInput:
    """A numeric feature's index in `numbers`, its imputation value, and its mean and scale after imputation."""

    feature: str
    position: int
    missing: int
    median: float
    mean: float
    scale: float

    @classmethod
    def learn(
        cls, feature: str, position: int, summary: FeatureSummary, row_count: int
    ) -> "NumericInput":
        """Derive the mean and scale after median imputation from the summary, avoiding another pass over the data."""
        missing = row_count - summary.count
        if summary.low == summary.high:
            return cls(feature, position, missing, summary.median, summary.median, 1.0)
        missing_fraction = missing / row_count
        shift = summary.median - summary.mean
        variance = (1 - missing_fraction) * (
            summary.variance + missing_fraction * shift**2
        )
        mean = summary.mean + missing_fraction * shift
        return cls(
            feature, position, missing, summary.median, mean, sqrt(variance) or 1.0
        )


class TrainingStatistics(NamedTuple):
    """Training set statistics for the target and for every numeric feature with at least one value."""

    target: FeatureSummary
    numeric: Sequence[NumericInput]

    def inputs_of(self, feature_spec: str) -> list[NumericInput]:
        """Return the numeric inputs of a feature set."""
        selected_features, _ = resolve_feature_set(
            feature_spec, [stats.feature for stats in self.numeric]
        )
        return [stats for stats in self.numeric if stats.feature in selected_features]


def learn_statistics(
    table: FeatureTable, row_sets: Iterable[TrainingRows]
) -> dict[TrainingRows, TrainingStatistics]:
    """Compute statistics for each training set in a few shared passes."""
    row_sets = list(row_sets)
    numbers_and_target = F.array_append("numbers", F.col(TARGET))
    summaries = summarize(
        table.rows, numbers_and_target, [row_set.predicate() for row_set in row_sets]
    )
    statistics = {}
    for row_set, feature_summaries in zip(row_sets, summaries, strict=True):
        if not (target := feature_summaries.pop(len(table.numeric), None)):
            raise InputError(
                f"there are no rows to learn from through {row_set.last_day}"
            )
        inputs = (
            NumericInput.learn(
                table.numeric[index], index, feature_summaries[index], target.count
            )
            for index in sorted(feature_summaries)
        )
        statistics[row_set] = TrainingStatistics(target, tuple(inputs))
    return statistics


class FeatureBlock(NamedTuple):
    """A block of rows as a dense `inputs` matrix: numeric features, then the one-hot columns active in the block.

    `columns` maps these to the model's input indices, so `inputs @ weights[columns]` is a linear forecast.
    """

    lines: np.ndarray
    targets: np.ndarray
    inputs: np.ndarray
    columns: np.ndarray


class Rows(NamedTuple):
    """Encoded rows within a task. `places` holds the active one-hot index per categorical feature, or -1 if none."""

    lines: np.ndarray
    targets: np.ndarray
    numbers: np.ndarray
    places: np.ndarray

    def at(self, index: np.ndarray | slice) -> "Rows":
        """Return the rows selected by `index`."""
        return Rows(*(values[index] for values in self))

    def spelled_out(self) -> FeatureBlock:
        """Expand all rows into a single dense, one-hot encoded block."""
        num_numeric = self.numbers.shape[1]
        is_known = self.places >= 0
        active_inputs, column_indices = np.unique(
            self.places[is_known], return_inverse=True
        )
        inputs = np.zeros(
            (len(self.lines), num_numeric + len(active_inputs)), self.numbers.dtype
        )
        inputs[:, :num_numeric] = self.numbers
        inputs[np.nonzero(is_known)[0], num_numeric + column_indices] = 1
        return FeatureBlock(
            self.lines,
            self.targets,
            inputs,
            np.concatenate([np.arange(num_numeric), active_inputs]),
        )

    def blocks(self, block_size: int = BLOCK_ROWS) -> Iterator[FeatureBlock]:
        """Yield the rows in order as dense blocks of up to `block_size` rows."""
        return (
            self.at(slice(start, start + block_size)).spelled_out()
            for start in range(0, len(self.lines), block_size)
        )


@dataclass(frozen=True, eq=False)
class Encoder:
    """Preprocessing parameters fitted on one training set, stored as arrays for use in tasks.

    Model inputs are the numeric features followed by one one-hot indicator per category seen in training.
    `slots` holds each numeric input's index in `numbers`, followed by each indicator's category code.
    `places` is the inverse mapping from code to input index, or -1. `bounds` holds the first input index of each
    categorical feature, followed by the total input count. If `edges` is set, numeric features are binned.
    """

    slots: np.ndarray
    medians: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    places: np.ndarray
    bounds: tuple[int, ...]
    edges: Sequence[np.ndarray] | None = None

    @classmethod
    def of(
        cls,
        numeric_inputs: Sequence[NumericInput],
        code_counts: np.ndarray,
        first_codes: np.ndarray,
    ) -> "Encoder":
        """Build an encoder from training row counts per code. Null categories are imputed with the feature's mode."""
        slots = [[stats.position for stats in numeric_inputs]]
        bounds = [len(numeric_inputs)]
        code_to_input = np.full(len(code_counts), -1, np.int32)
        for null_code, end_code in pairwise(first_codes):
            seen_codes = (
                null_code + 1 + np.flatnonzero(code_counts[null_code + 1 : end_code])
            )
            code_to_input[seen_codes] = bounds[-1] + np.arange(len(seen_codes))
            if len(seen_codes):
                code_to_input[null_code] = bounds[-1] + code_counts[seen_codes].argmax()
            slots.append(seen_codes)
            bounds.append(bounds[-1] + len(seen_codes))
        numeric_params = np.reshape(
            [(stats.median, stats.mean, stats.scale) for stats in numeric_inputs],
            (-1, 3),
        ).T.copy()
        return cls(
            np.concatenate(slots).astype(np.int32),
            *numeric_params,
            code_to_input,
            tuple(bounds),
        )

    @property
    def numeric(self) -> int:
        return self.bounds[0]

    @property
    def width(self) -> int:
        return self.bounds[-1]

    def encode(self, records: np.ndarray, indices: np.ndarray | None = None) -> Rows:
        """Impute and then bin or standardise row store records, optionally only those at `indices`.

        Records are read one block at a time to avoid copying the whole array.
        """
        indices = np.arange(len(records)) if indices is None else indices
        numeric_values = np.empty((len(indices), self.numeric))
        for block_slice in chunk_slices(len(indices), BLOCK_ROWS):
            block = records["numbers"][indices[block_slice]].take(
                self.slots[: self.numeric], 1, numeric_values[block_slice], "clip"
            )
            np.copyto(block, self.medians, where=np.isnan(block))
            if self.edges is None:
                block -= self.centres
                block /= self.scales
        if self.edges is not None:
            bins = np.array(
                [*map(bins_of, self.edges, blocked_transpose(numeric_values))], np.uint8
            )
            numeric_values = np.ascontiguousarray(bins.T).reshape(numeric_values.shape)
        line_ids, targets, codes = (
            records[name][indices] for name in ("line_id", "target", "codes")
        )
        return Rows(line_ids, targets, numeric_values, self.places[codes])
