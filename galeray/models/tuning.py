"""Tune a model family's hyperparameters on the validation period and refit the best candidates.

MLlib's cross-validator assigns folds at random, which would leak future data into training, so folds here are
chronological. Fold scores are reported for each candidate, but selection uses validation error only.

Each family receives all its candidates, folds and scenarios at once and fits them in shared passes.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeray.domain import TARGET, TEST, VALIDATION
from galeray.errors import InputError
from galeray.functions.metrics import METRIC_NAMES
from galeray.models.design import Design, Holdout, prepare_designs, stage_holdouts
from galeray.models.families import ModelFamily
from galeray.models.preprocessing import ROW_COLUMNS, FeatureTable
from galeray.models.store import RowStore
from galeray.models.trials import WEIGHT_KINDS, FitResults, Params, Trial
from galeray.operators.evaluation import compute_error_metrics
from galeray.operators.scenarios import Scenario, build_cohort_folds

TUNING_COLUMNS = {
    "model": "string",
    "grid_index": "int",
    "params": "string",
    "valid_rows": "bigint",
    **{f"valid_{name}": "double" for name in METRIC_NAMES},
    "cv_mean_rmse": "double",
    "cv_std_rmse": "double",
    "is_best": "boolean",
}

ErrorMetrics = Mapping[str, float]


@dataclass(frozen=True)
class TuningPlan:
    """A scenario's designs on a row store: one per requested stage and one per cross-validation fold."""

    scenario: Scenario
    store: RowStore
    stages: Mapping[str, Design]
    folds: Sequence[Design]


def build_tuning_plans(
    table: FeatureTable,
    scenarios: Sequence[Scenario],
    stages: Sequence[str] = (VALIDATION, TEST),
    cross_validate: bool = False,
) -> list[TuningPlan]:
    """Build one plan per scenario, or none if there are no holdouts. Designs share a store but not preprocessing."""
    holdouts = {
        (scenario, stage): stage_holdouts(scenario)[stage]
        for scenario in scenarios
        for stage in stages
    }
    folds = (
        build_cohort_folds(table.rows, scenarios).collect() if cross_validate else []
    )
    for fold in sorted(folds, key=lambda fold: fold.fold):
        for scenario in scenarios:
            if scenario.cohort == (fold["split"], fold.subset):
                holdouts[scenario, fold.fold] = Holdout.within(
                    scenario, fold.train_end, fold.valid_end
                )
    if not holdouts:
        return []
    store, designs = prepare_designs(table, holdouts)
    return [
        TuningPlan(
            scenario,
            store,
            {stage: designs[scenario, stage] for stage in stages},
            [
                design
                for (design_scenario, stage_or_fold), design in designs.items()
                if design_scenario == scenario and stage_or_fold not in stages
            ],
        )
        for scenario in scenarios
    ]


def compute_trial_errors(
    fit_results: FitResults, trials: Sequence[Trial]
) -> list[list[ErrorMetrics]]:
    """Compute the row count `n` and error metrics for every candidate of every trial in a single aggregation."""
    predictions_df = fit_results.forecasts.select(
        "trial", TARGET, F.posexplode("forecasts").alias("candidate", "prediction")
    )
    metrics = {
        (row.trial, row.candidate): row.asDict()
        for row in compute_error_metrics(
            predictions_df, ["trial", "candidate"]
        ).collect()
    }
    for trial_id, trial in enumerate(trials):
        if (trial_id, 0) not in metrics:
            raise InputError(
                f"there are no rows to score after {trial.design.learned.last_day}"
            )
    return [
        [metrics[trial_id, index] for index in range(len(trial.candidates))]
        for trial_id, trial in enumerate(trials)
    ]


def summarize_folds(fold_metrics: Sequence[ErrorMetrics]) -> dict[str, float | None]:
    """Return the unweighted mean and population standard deviation of RMSE across folds."""
    rmse_values = [fold["rmse"] for fold in fold_metrics]
    return {
        "cv_mean_rmse": fmean(rmse_values) if rmse_values else None,
        "cv_std_rmse": pstdev(rmse_values) if rmse_values else None,
    }


def _build_tuning_records(
    family: ModelFamily,
    validation_metrics: Sequence[ErrorMetrics],
    fold_metrics: Sequence[Sequence[ErrorMetrics]],
) -> list[dict]:
    best_index = min(
        range(len(family.grid)), key=lambda index: validation_metrics[index]["rmse"]
    )
    return [
        {
            **params,
            "model": family.name,
            "grid_index": index,
            "params": json.dumps(params, default=str),
            "valid_rows": validation_metrics[index]["n"],
            **{
                f"valid_{name}": validation_metrics[index][name]
                for name in METRIC_NAMES
            },
            **summarize_folds([fold[index] for fold in fold_metrics]),
            "is_best": index == best_index,
        }
        for index, params in enumerate(family.grid)
    ]


def select_best_record(records: Sequence[dict]) -> dict:
    """Return a family's tuning record with the lowest validation RMSE. Ties go to the earlier candidate."""
    return next(record for record in records if record["is_best"])


class GridSearchResult(NamedTuple):
    """Tuning `records` for each plan, with each hyperparameter also included as a separate field.

    In `fitted`, trial k holds the validation forecasts for plan k.
    """

    records: Sequence[Sequence[dict]]
    fitted: FitResults


def search(family: ModelFamily, plans: Sequence[TuningPlan]) -> GridSearchResult:
    """Evaluate every candidate in a family's grid on each plan's validation period and folds."""
    designs = [
        *(plan.stages[VALIDATION] for plan in plans),
        *(fold for plan in plans for fold in plan.folds),
    ]
    trials = [Trial(design, family.grid) for design in designs]
    fit_results = family.fit(plans[0].store, trials)
    trial_errors = iter(compute_trial_errors(fit_results, trials))
    validation_results = zip(plans, list(islice(trial_errors, len(plans))), strict=True)
    return GridSearchResult(
        [
            _build_tuning_records(
                family, metrics, list(islice(trial_errors, len(plan.folds)))
            )
            for plan, metrics in validation_results
        ],
        fit_results,
    )


def fit_stage(
    family: ModelFamily,
    plans: Sequence[TuningPlan],
    stage: str,
    params_per_plan: Sequence[Params],
) -> FitResults:
    """Fit one candidate per plan on the given stage."""
    trials = [
        Trial(plan.stages[stage], [params])
        for plan, params in zip(plans, params_per_plan, strict=True)
    ]
    return family.fit(plans[0].store, trials)


class TuningResult(NamedTuple):
    """A family's tuning `records` per plan, and the best candidates' forecasts and refitted weights by `scenario`."""

    records: Sequence[Sequence[dict]]
    forecasts: DataFrame
    weights: DataFrame


def tune(family: ModelFamily, plans: Sequence[TuningPlan]) -> TuningResult:
    """Run a grid search, then refit each plan's best candidate and its preprocessing to forecast the test period."""
    search_result = search(family, plans)
    best_indices = [
        select_best_record(records)["grid_index"] for records in search_result.records
    ]
    refit_results = fit_stage(
        family, plans, TEST, [family.grid[index] for index in best_indices]
    )
    validation_df = search_result.fitted.predictions(
        dict(enumerate(best_indices))
    ).withColumn("stage", F.lit(VALIDATION))
    test_df = refit_results.predictions(dict.fromkeys(range(len(plans)), 0)).withColumn(
        "stage", F.lit(TEST)
    )
    scenario_col = F.lit([plan.scenario.name for plan in plans])[F.col("trial")]
    id_columns = scenario_col.alias("scenario"), F.lit(family.name).alias("model")
    return TuningResult(
        search_result.records,
        validation_df.union(test_df).select(
            *id_columns, "stage", *ROW_COLUMNS, "prediction"
        ),
        refit_results.weights.select(
            *id_columns,
            "feature",
            *WEIGHT_KINDS,
            F.abs("coefficient").alias("abs_coefficient"),
        ),
    )
