"""A small synthetic panel dataset with a known signal, and helpers for fitting models to it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark.sql import SparkSession

from galeray.models.design import Design, Holdout, prepare_designs
from galeray.models.families import FAMILIES, ModelFamily
from galeray.models.preprocessing import FeatureTable, TrainingRows
from galeray.models.store import RowStore
from galeray.models.trials import FitResults, Params, Trial
from tests.support import make_df, month

SCHEMA = """line_id bigint, asset_id string, date date, technology string, country string, wind_speed_10m double,
            precip_mm double, latitude double, temp_2m_c double, generation_per_mw double"""
TRAINING = TrainingRows(date(2022, 12, 31))
HOLDOUTS = {
    "later": Holdout(TRAINING, None, "core"),
    "own": Holdout(TRAINING, TRAINING.last_day, "core", date.min),
}


def make_synthetic_rows(num_rows: int = 10_000) -> list[tuple]:
    """Generate rows whose target peaks at mid-range wind speed.

    Precipitation is noise, latitude is constant, and temperature is null before 2023.
    """
    rng, rows = np.random.default_rng(1), []
    for line_id in range(num_rows):
        day = month(line_id % 72)
        wind = rng.uniform(-2, 2)
        technology = ["solar", "onshore_wind"][rng.integers(2)]
        country = (
            "Newland"
            if day.year > 2022 and line_id % 5 == 0
            else [None, "Aland", "Aland", "Bland"][rng.integers(4)]
        )
        target = 4 - wind**2 + (technology == "solar") + rng.normal(0, 0.05)
        precipitation = None if line_id % 9 == 0 else rng.random()
        temperature = 5.0 if day.year > 2022 else None
        rows.append(
            (
                line_id,
                "A",
                day,
                technology,
                country,
                wind,
                precipitation,
                55.0,
                temperature,
                target,
            )
        )
    return rows


class Problem(NamedTuple):
    """Two designs trained on data through 2022: `later` predicts out of sample and `own` predicts in sample."""

    store: RowStore
    later: Design
    own: Design

    @classmethod
    def of(cls, spark: SparkSession, rows: Sequence[tuple]) -> "Problem":
        return cls.on(FeatureTable.store(make_df(spark, SCHEMA, rows)))

    @classmethod
    def on(cls, table: FeatureTable) -> "Problem":
        store, designs = prepare_designs(table, HOLDOUTS)
        return cls(store, **designs)

    def fit(
        self, family: ModelFamily | str, *candidates: Params, on_own_rows: bool = False
    ) -> FitResults:
        """Fit each candidate, given as overrides of the model family's default hyperparameters."""
        family = FAMILIES[family] if isinstance(family, str) else family
        param_sets = [family.defaults | overrides for overrides in candidates or [{}]]
        return family.fit(
            self.store, [Trial(self.own if on_own_rows else self.later, param_sets)]
        )


def collect_targets_and_forecasts(
    results: FitResults, trial: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trial's targets ordered by `line_id`, and a forecast matrix with one row per candidate."""
    forecasts_pdf = (
        results.forecasts.where(f"trial = {trial}").toPandas().sort_values("line_id")
    )
    return (
        forecasts_pdf.generation_per_mw.to_numpy(),
        np.stack(forecasts_pdf.forecasts).T,
    )


def collect_weights(results: FitResults, weight_col: str) -> dict[str, float]:
    """Return the values of `weight_col` keyed by feature name, in input order."""
    return {
        row.feature: row[weight_col]
        for row in sorted(results.weights.collect(), key=lambda row: row.input)
    }


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the context."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
