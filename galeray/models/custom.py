"""Custom model families, which are tuned, cross-validated and refitted like the built-in ones.

Define one from either an aggregation-based fitting procedure or an MLlib estimator.
"""

from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.domain import TARGET
from galeray.models.design import Design
from galeray.models.families import ModelFamily
from galeray.models.passes import Batches, Cost, FitGenerator, Measure, run_fits
from galeray.models.preprocessing import FeatureBlock
from galeray.models.store import RecordChunk, RowStore
from galeray.models.trials import (
    FitResults,
    Model,
    Params,
    Trial,
    apply_models,
    build_forecast_batch,
    sum_partial_forecasts,
    build_weight_table,
)
from galeray.session import rebind_to_session, run_concurrently
from galeray.sources.workspace import checkpointed

Kernel = Callable[[Iterator[FeatureBlock]], np.ndarray]
FitProcedure = Generator[Kernel, np.ndarray, Model]

# Maps the feature weight attributes of MLlib regression models to this project's weight types.
_MLLIB_WEIGHTS = {"featureImportances": "importance", "coefficients": "coefficient"}
_EXAMPLE_COLUMNS = {
    "trial": "int",
    "line_id": "long",
    "label": "double",
    "inputs": "array<double>",
}


def _apply_scaling(trials: Sequence[Trial], scaled: bool) -> list[Trial]:
    return [
        trial if scaled else trial._replace(design=trial.design.unscaled())
        for trial in trials
    ]


def _run_training_kernel(
    kernel: Kernel, design: Design, portion: RecordChunk
) -> np.ndarray:
    return np.asarray(kernel(design.training_blocks(portion)), np.float64)


def _procedure_to_fit(design: Design, procedure: FitProcedure) -> FitGenerator:
    total = None
    while True:
        try:
            kernel = procedure.send(total)
        except StopIteration as stop:
            return stop.value
        cost = Cost(np.size(kernel(iter(()))), 4 * design.cells)
        (total,) = yield [Measure(partial(_run_training_kernel, kernel, design), cost)]


def _fit_by_aggregation(
    procedure: Callable[..., FitProcedure],
    scaled: bool,
    store: RowStore,
    trials: Sequence[Trial],
) -> FitResults:
    trials = _apply_scaling(trials, scaled)
    fits = [
        _procedure_to_fit(design, procedure(design, **params))
        for design, candidates in trials
        for params in candidates
    ]
    return apply_models(store, trials, run_fits(fits, store.totals))


def aggregation_family(
    name: str,
    procedure: Callable[..., FitProcedure],
    grid: Sequence[Params],
    scaled: bool = True,
) -> ModelFamily:
    """Create a model family fitted by the generator `procedure(design, **candidate)`.

    For each pass over the training data, the generator yields a kernel: a function from zero or more `FeatureBlock`s
    to a fixed-shape array. It receives the kernel's output summed over all rows, and finally returns a `Model`. Kernels
    for all candidates, folds and scenarios share the same Spark jobs. See `galeray.models.huber` for an example.

    Numeric features are standardised if `scaled` is true; otherwise they are only imputed.
    """
    return ModelFamily(
        name, partial(_fit_by_aggregation, procedure, scaled), grid[0], grid
    )


def _iter_example_batches(
    trial: int, design: Design, is_training: bool, portion: RecordChunk
) -> Batches:
    for block in (design.training if is_training else design.scoring)(portion).blocks():
        features = np.zeros((len(block.lines), design.encoder.width))
        features[:, block.columns] = block.inputs
        yield build_forecast_batch(
            trial, block.lines, block.targets, features
        ).rename_columns(list(_EXAMPLE_COLUMNS))


def _build_examples_df(
    store: RowStore, trial: int, design: Design, is_training: bool
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _EXAMPLE_COLUMNS.items())
    examples_df = store.tiles([Cost(0, design.cells)]).emitted(
        [partial(_iter_example_batches, trial, design, is_training)], schema
    )
    return (
        rebind_to_session(store.spark, examples_df)
        .withColumn("features", array_to_vector(F.col("inputs")))
        .drop("inputs")
    )


def _get_feature_weights(model: Transformer) -> Mapping[str, np.ndarray]:
    return {
        weight_type: getattr(model, attr).toArray()
        for attr, weight_type in _MLLIB_WEIGHTS.items()
        if hasattr(model, attr)
    }


def _fit_estimator(
    make: Callable[..., Estimator],
    scaled: bool,
    store: RowStore,
    trials: Sequence[Trial],
) -> FitResults:
    def fit_trial(
        trial_id: int, trial: Trial
    ) -> tuple[DataFrame, Mapping[str, np.ndarray]]:
        training_df, scoring_df = (
            _build_examples_df(store, trial_id, trial.design, is_training)
            for is_training in (True, False)
        )
        models = [make(**params).fit(training_df) for params in trial.candidates]
        partial_dfs = []
        for model in models:
            partial_forecasts = F.array(
                *(
                    F.col("prediction") if other is model else F.lit(0.0)
                    for other in models
                )
            )
            predictions_df = model.transform(scoring_df).withColumnRenamed(
                "label", TARGET
            )
            partial_dfs.append(
                predictions_df.select(
                    "trial", "line_id", TARGET, partial_forecasts.alias("forecasts")
                )
            )
        return checkpointed(reduce(DataFrame.union, partial_dfs)), (
            _get_feature_weights(models[0]) if trial.is_final else {}
        )

    trials = _apply_scaling(trials, scaled)
    forecast_dfs, trial_weights = zip(
        *run_concurrently(
            store.spark, (partial(fit_trial, *args) for args in enumerate(trials))
        ),
        strict=True,
    )
    weight_table = build_weight_table(
        store,
        (
            (trial_id, trials[trial_id].design, weights)
            for trial_id, weights in enumerate(trial_weights)
        ),
    )
    return FitResults(
        store,
        sum_partial_forecasts(trials, reduce(DataFrame.union, forecast_dfs)),
        weight_table,
        {},
    )


def estimator_family(
    name: str,
    make: Callable[..., Estimator],
    grid: Sequence[Params],
    scaled: bool = True,
) -> ModelFamily:
    """Create a model family from the MLlib estimator factory `make(**candidate)`.

    Estimators must use the default `features`, `label` and `prediction` columns. Each candidate and fold is
    fitted separately on dense vectors.
    """
    return ModelFamily(name, partial(_fit_estimator, make, scaled), grid[0], grid)
