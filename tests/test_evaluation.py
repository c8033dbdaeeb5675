import math

import pytest

from galeray.functions.metrics import METRIC_NAMES
from galeray.operators import evaluation
from tests.support import make_df, month, to_sorted_tuples

FORECAST_SCHEMA = """scenario string, model string, stage string, asset_id string, date date,
               generation_per_mw double, prediction double"""


def compute_accuracy_metrics(spark, pairs):
    forecasts_df = make_df(
        spark,
        FORECAST_SCHEMA,
        [("s", "m", "test", "A", month(0), *pair) for pair in pairs],
    )
    return evaluation.compute_error_metrics(forecasts_df).first()


def test_computes_error_metrics(spark):
    metrics = compute_accuracy_metrics(
        spark, [(1, 2), (2, 2), (3, 2), (4, 6), (None, 1), (1, None)]
    )
    assert metrics.n == 4
    assert [metrics[name] for name in METRIC_NAMES] == pytest.approx(
        [1, 1.224745, -0.2, 45.833333, 36.666667, 0.5, 0.774597]
    )


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(0.1, 0.1)] * 3, 1),
        ([(0.1, 0.1), (0.1, 0.2)], 0),
        ([(1, 2)], None),
        ([(1, 2), (3, 2)], 0),
    ],
)
def test_correlation_is_null_for_constant_series(spark, pairs, r2):
    metrics = compute_accuracy_metrics(spark, pairs)
    assert (metrics.r2, metrics.corr) == (r2, None)


def test_percentage_errors_are_finite_for_zero_actuals(spark):
    metrics = compute_accuracy_metrics(spark, [(0, 1e-8), (0, 0)])
    assert (metrics.mape_pct, metrics.smape_pct) == pytest.approx((50, 50))


def test_ranking_ignores_floating_point_error_in_ties(spark):
    rows = [
        ("s", "test", "B", 0.3, 1),
        ("s", "test", "A", 0.1 + 0.2, 1),
        ("s", "test", "C", 0.3, 0.5),
    ]
    metrics_df = make_df(
        spark,
        "scenario string, stage string, model string, rmse double, mae double",
        rows,
    )
    assert to_sorted_tuples(evaluation.rank_models(metrics_df), "rank", "model") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
    ]


def test_ensemble_weights_members_equally_and_requires_all_predictions(spark):
    errors_by_model = {
        "Baseline_X": 0,
        "Ensemble_Old": 0,
        "A": 1,
        "B": 2,
        "C": 3,
        "D": 4,
    }
    rows = [
        ("s", model, "validation", "x", month(60), 0, error)
        for model, error in errors_by_model.items()
    ]
    predictions = [("A", 0), ("A", 6), ("B", 6), ("C", 9), ("D", 0)]
    rows += [
        ("s", model, "test", "x", month(72), None, prediction)
        for model, prediction in predictions
    ]
    rows += [
        ("s", model, "test", "y", month(72), 1, prediction)
        for model, prediction in [("A", 1), ("B", 1), ("C", None)]
    ]
    rows += [("alone", "A", "validation", "x", month(60), 0, 1)]
    ensemble_df = evaluation.build_ensemble(make_df(spark, FORECAST_SCHEMA, rows))
    assert to_sorted_tuples(
        ensemble_df, "stage", "members", "generation_per_mw", "prediction"
    ) == [
        ("test", 3, None, 6),
        ("validation", 3, 0, 2),
    ]


def test_headline_models_are_ordered_by_priority_with_baseline_last(spark):
    models = [
        "Zeta",
        "Alpha",
        "Beta",
        "Ridge",
        "Ensemble_X",
        "Baseline_A",
        "Baseline_AssetMean",
    ]
    forecasts_df = make_df(
        spark,
        FORECAST_SCHEMA,
        [("s", model, "test", "x", month(72), 1, 2) for model in models],
    )
    headline_df = evaluation.select_headline_errors(
        evaluation.compute_monthly_errors(forecasts_df)
    )
    actual = to_sorted_tuples(headline_df, "display_order", "model")
    assert actual == [
        (1, "Ridge"),
        (2, "Alpha"),
        (3, "Beta"),
        (4, "Baseline_AssetMean"),
    ]
