"""Input and output types shared by all model families, and helpers for building their results."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.domain import ASSET_MONTH, TARGET
from galeray.models.design import Design
from galeray.models.passes import Batches, Cost
from galeray.models.preprocessing import FeatureBlock
from galeray.models.store import RecordChunk, RowStore
from galeray.session import rebind_to_session

Params = Mapping[str, object]

FORECAST_SCHEMA = f"trial int, line_id long, {TARGET} double, forecasts array<double>"
WEIGHT_KINDS = ("importance", "coefficient")

_WEIGHTS_SCHEMA = pa.schema(
    {
        "trial": pa.int32(),
        "input": pa.int32(),
        "position": pa.int32(),
        "code": pa.int32(),
    }
    | dict.fromkeys(WEIGHT_KINDS, pa.float64())
)


class Trial(NamedTuple):
    """Hyperparameter candidates from one model family, to be fitted on one design."""

    design: Design
    candidates: Sequence[Params]

    @property
    def is_final(self) -> bool:
        """Whether the trial has a single candidate, in which case its model and weights are worth retaining."""
        return len(self.candidates) == 1


class Model(Protocol):
    """A fitted model whose size is independent of the row count, so it can be broadcast to tasks."""

    def forecast(self, block: FeatureBlock) -> np.ndarray:
        """Return a forecast for each row in the block."""

    def weights(self) -> Mapping[str, np.ndarray]:
        """Return the `importance` or `coefficient` of each input, or an empty mapping if the model has neither."""


@dataclass(frozen=True)
class FitResults:
    """Results for a list of trials, keyed by trial index.

    `forecasts` follows `FORECAST_SCHEMA`, with one value per candidate. `weights` comes from `build_weight_table`.
    Only final trials have weights. They also have a model if the family's models are small enough to keep in memory.
    """

    store: RowStore
    forecasts: DataFrame
    weights: DataFrame
    models: Mapping[int, object]

    def predictions(self, candidate_by_trial: Mapping[int, int]) -> DataFrame:
        """Return `trial`, the row keys, the target, and the `prediction` of each trial's selected candidate."""
        candidate_expr = f"map({', '.join(f'{trial}, {index}' for trial, index in candidate_by_trial.items())})[trial]"
        forecasts_df = self.forecasts.where(F.col("trial").isin(*candidate_by_trial))
        predictions_df = forecasts_df.selectExpr(
            "trial", "line_id", TARGET, f"forecasts[{candidate_expr}] AS prediction"
        )
        return predictions_df.join(
            self.store.table.rows.select("line_id", *ASSET_MONTH), "line_id"
        )


def build_forecast_batch(
    trial: int, line_ids: np.ndarray, targets: np.ndarray, forecasts: np.ndarray
) -> pa.RecordBatch:
    """Build a `FORECAST_SCHEMA` record batch from a matrix with one column per candidate."""
    forecast_lists = pa.FixedSizeListArray.from_arrays(
        forecasts.ravel(), forecasts.shape[1]
    ).cast(pa.list_(pa.float64()))
    columns = [
        np.full(len(line_ids), trial, np.int32),
        line_ids,
        pa.array(targets, from_pandas=True),
        forecast_lists,
    ]
    return pa.record_batch(columns, ["trial", "line_id", TARGET, "forecasts"])


def sum_partial_forecasts(trials: Sequence[Trial], partials_df: DataFrame) -> DataFrame:
    """Sum partial forecasts in `FORECAST_SCHEMA` element-wise for each trial and `line_id`."""
    sums = (
        F.sum(F.get("forecasts", index))
        for index in range(max(len(trial.candidates) for trial in trials))
    )
    return partials_df.groupBy("trial", "line_id").agg(
        F.max(TARGET).alias(TARGET), F.array(*sums).alias("forecasts")
    )


def build_weight_table(
    store: RowStore,
    trial_weights: Iterable[tuple[int, Design, Mapping[str, np.ndarray]]],
) -> DataFrame:
    """Return the `trial`, `input`, `feature` name and `WEIGHT_KINDS` columns for each trial that has weights."""
    tables = [_WEIGHTS_SCHEMA.empty_table()]
    for trial, design, weights in trial_weights:
        if weights:
            slots, input_indices = design.encoder.slots, np.arange(design.encoder.width)
            is_numeric = input_indices < design.encoder.numeric
            source_columns = pa.array(slots, mask=~is_numeric), pa.array(
                slots, mask=is_numeric
            )
            weight_columns = (
                weights.get(kind, pa.nulls(len(input_indices))) for kind in WEIGHT_KINDS
            )
            tables.append(
                pa.table(
                    [
                        np.full(len(input_indices), trial),
                        input_indices,
                        *source_columns,
                        *weight_columns,
                    ],
                    schema=_WEIGHTS_SCHEMA,
                )
            )
    numeric_name = F.get(
        F.lit([f"num__{name}" for name in store.table.numeric]), "position"
    )
    categories_df = store.table.vocabulary.described()
    indicators_df = categories_df.selectExpr(
        "code", "concat('cat__', feature, '_', category) AS indicator"
    )
    joined_df = store.spark.createDataFrame(pa.concat_tables(tables)).join(
        indicators_df, "code", "left"
    )
    return joined_df.select(
        "trial",
        "input",
        F.coalesce(numeric_name, "indicator").alias("feature"),
        *WEIGHT_KINDS,
    )


def _forecast_chunk(
    trial: int, design: Design, models: Sequence[Model], portion: RecordChunk
) -> Batches:
    rows = design.scoring(portion)
    if block_forecasts := [
        np.column_stack([model.forecast(block) for model in models])
        for block in rows.blocks()
    ]:
        yield build_forecast_batch(
            trial, rows.lines, rows.targets, np.concatenate(block_forecasts)
        )


def apply_models(
    store: RowStore, trials: Sequence[Trial], models: Iterable[Model]
) -> FitResults:
    """Score all models in one pass. `models` must have one model per candidate, ordered by trial then candidate."""
    model_iter = iter(models)
    models_by_trial = [
        (trial_id, trial, [next(model_iter) for _ in trial.candidates])
        for trial_id, trial in enumerate(trials)
    ]
    tiles = store.tiles(
        [Cost(0, trial.design.cells * len(trial.candidates)) for trial in trials]
    )
    forecast_fns = [
        partial(_forecast_chunk, trial_id, trial.design, trial_models)
        for trial_id, trial, trial_models in models_by_trial
    ]
    forecasts_df = tiles.emitted(forecast_fns, FORECAST_SCHEMA)
    final_models = {
        trial_id: trial_models[0]
        for trial_id, trial, trial_models in models_by_trial
        if trial.is_final
    }
    weights_df = build_weight_table(
        store,
        (
            (trial_id, trials[trial_id].design, model.weights())
            for trial_id, model in final_models.items()
        ),
    )
    return FitResults(
        store, rebind_to_session(store.spark, forecasts_df), weights_df, final_models
    )
