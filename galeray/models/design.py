"""Holdout designs: which rows of the store to train on, which to score, and how to encode them."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

import numpy as np

from galeray.domain import TEST, VALIDATION
from galeray.functions.arrays import chunk_slices
from galeray.models.passes import Cost, Measure
from galeray.models.preprocessing import (
    BLOCK_ROWS,
    FeatureBlock,
    Encoder,
    FeatureTable,
    Rows,
    TrainingRows,
    learn_statistics,
)
from galeray.models.store import RecordChunk, RowStore
from galeray.operators.medians import FeatureSummary
from galeray.operators.scenarios import Scenario
from galeray.session import run_concurrently

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Holdout:
    """A time-based split: train on `training`, then score the same subset through `score_end` (unbounded if None).

    Scoring starts the day after the training period unless `score_start` is set.
    """

    training: TrainingRows
    score_end: date | None
    feature_spec: str
    score_start: date | None = None

    @classmethod
    def within(
        cls, scenario: Scenario, train_end: date, score_end: date | None
    ) -> "Holdout":
        return cls(
            TrainingRows(train_end, scenario.subset), score_end, scenario.feature_spec
        )


def stage_holdouts(scenario: Scenario) -> dict[str, Holdout]:
    """Return the validation holdout (fitted on training rows) and test holdout (fitted on training plus validation)."""
    split = scenario.split
    return {
        VALIDATION: Holdout.within(scenario, split.train_end, split.valid_end),
        TEST: Holdout.within(scenario, split.valid_end, None),
    }


@dataclass(frozen=True)
class RowFilter:
    """Filters records by store subset and inclusive date range, optionally requiring a non-missing target."""

    subset: int
    first_day: date
    last_day: date
    needs_target: bool

    def holds(self, records: np.ndarray) -> np.ndarray:
        first, last = ((day - _EPOCH).days for day in (self.first_day, self.last_day))
        mask = (
            records["subsets"][:, self.subset]
            & (records["day"] >= first)
            & (records["day"] <= last)
        )
        return mask & ~np.isnan(records["target"]) if self.needs_target else mask


@dataclass(frozen=True, eq=False)
class Design:
    """The executor-side form of a holdout: training and scoring filters, an encoder, and training target statistics."""

    learned: RowFilter
    scored: RowFilter
    encoder: Encoder
    target: FeatureSummary

    @property
    def cells(self) -> int:
        """The number of values in the training rows, used to estimate the cost of a pass."""
        return self.target.count * (self.encoder.numeric + len(self.encoder.bounds))

    def unscaled(self) -> "Design":
        """Return a copy of this design that leaves numeric features in their original units."""
        centres = np.zeros(self.encoder.numeric)
        scales = np.ones(self.encoder.numeric)
        return replace(
            self, encoder=replace(self.encoder, centres=centres, scales=scales)
        )

    def encoded(self, records: np.ndarray, mask: np.ndarray) -> Rows:
        """Encode the records selected by `mask` as features."""
        return self.encoder.encode(records, np.flatnonzero(mask))

    def _training(self, records: np.ndarray) -> Rows:
        return self.encoded(records, self.learned.holds(records))

    def _scoring(self, records: np.ndarray) -> Rows:
        return self.encoded(records, self.scored.holds(records))

    def _training_blocks(self, records: np.ndarray) -> list[FeatureBlock]:
        indices = np.flatnonzero(self.learned.holds(records))
        return [
            self.encoder.encode(records, indices[block_slice]).spelled_out()
            for block_slice in chunk_slices(len(indices), BLOCK_ROWS)
        ]

    def training(self, portion: RecordChunk) -> Rows:
        """Return the chunk's encoded training rows."""
        return portion.shared(self._training)

    def training_blocks(self, portion: RecordChunk) -> Iterator[FeatureBlock]:
        """Return the chunk's training rows as feature blocks. Blocks are cached across candidates; callers get copies."""
        return (
            FeatureBlock(*map(np.copy, block))
            for block in portion.shared(self._training_blocks)
        )

    def scoring(self, portion: RecordChunk) -> Rows:
        """Return the chunk's encoded scoring rows."""
        return portion.shared(self._scoring)


def _count_codes(mask: RowFilter, codes: int, portion: RecordChunk) -> np.ndarray:
    return np.bincount(
        portion.records["codes"][mask.holds(portion.records)].ravel(), minlength=codes
    )


def prepare_designs[K](
    table: FeatureTable, holdouts: Mapping[K, Holdout]
) -> tuple[RowStore, dict[K, Design]]:
    """Build a row store and one design per holdout, sharing all passes over the data. `holdouts` must not be empty."""
    training_sets = list(
        dict.fromkeys(holdout.training for holdout in holdouts.values())
    )
    subsets = list(dict.fromkeys(rows.subset for rows in training_sets))
    training_filters = {
        rows: RowFilter(subsets.index(rows.subset), date.min, rows.last_day, True)
        for rows in training_sets
    }
    statistics, store = run_concurrently(
        table.rows.sparkSession,
        [
            partial(learn_statistics, table, training_sets),
            partial(RowStore, table, subsets, len(holdouts)),
        ],
    )
    first_codes = table.vocabulary.first_codes
    num_codes = int(first_codes[-1])
    count_aggregations = [
        Measure(
            partial(_count_codes, row_filter, num_codes),
            Cost(num_codes, statistics[rows].target.count),
        )
        for rows, row_filter in training_filters.items()
    ]
    code_counts = dict(
        zip(training_sets, store.totals(count_aggregations), strict=True)
    )

    def build_design(holdout: Holdout) -> Design:
        rows = holdout.training
        score_start = holdout.score_start or rows.last_day + timedelta(days=1)
        scoring_filter = RowFilter(
            training_filters[rows].subset,
            score_start,
            holdout.score_end or date.max,
            False,
        )
        encoder = Encoder.of(
            statistics[rows].inputs_of(holdout.feature_spec),
            code_counts[rows],
            first_codes,
        )
        return Design(
            training_filters[rows], scoring_filter, encoder, statistics[rows].target
        )

    return store, {key: build_design(holdout) for key, holdout in holdouts.items()}
