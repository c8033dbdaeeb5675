import json
import math

import numpy as np
import pytest

from galeray.errors import InputError, MissingColumnsError
from galeray.operators import revenue
from galeray.plans import sql
from galeray.plans import revenue as plans
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import ASSET_MONTHS, FORECASTS, REVENUE_SCENARIOS
from tests.support import make_df, index_by_key, month, store, to_sorted_tuples

CASE = plans.RevenueCase("good", 0.8, "Ridge", "test")


def listings(*rows):
    return [dict(zip(REVENUE_SCENARIOS.columns, row, strict=True)) for row in rows]


@pytest.fixture
def folder(tmp_path):
    """Write input tables for one plant generating 10 owned MWh per month at spot prices of 0, 30, 60 and 90."""
    plant = {
        "asset_id": "A",
        "capacity_mw": 40,
        "ownership_fraction": 0.5,
        "generation_per_mw": 0.5,
    }
    panel = [
        {**plant, "line_id": i, "date": month(70 + i), "power_price_gbp_mwh": 30 * i}
        for i in range(4)
    ]
    store(
        tmp_path, ASSET_MONTHS, [{**panel[1], "line_id": 9, "capacity_mw": 999}, *panel]
    )

    base_forecast = {
        "asset_id": "A",
        "scenario": "run",
        "model": "Ridge",
        "generation_per_mw": 7,
        "prediction": 0.55,
    }
    stage_by_month = {71: "validation", 72: "test", 73: "test"}
    forecasts = [
        {**base_forecast, "date": month(index), "stage": stage}
        for index, stage in stage_by_month.items()
    ]
    forecasts += [
        {**base_forecast, "date": month(74), "stage": "test", "prediction": math.nan},
        {
            **base_forecast,
            "date": month(72),
            "stage": "test",
            "model": "Stray",
            "asset_id": "unknown",
        },
    ]
    store(tmp_path, FORECASTS, forecasts)
    store(
        tmp_path,
        REVENUE_SCENARIOS,
        listings(
            *[("good", "run", "Ridge")] * 2,
            ("good", "run", "NeverRun"),
            ("absent", "other", "Ridge"),
            ("unlisted", "run", "NeverRun"),
            ("unmatched", "run", "Ridge"),
            ("unmatched", "run", "Stray"),
        ),
    )
    return tmp_path


def test_scenario_status_reports_failure_reasons(spark, folder):
    assert to_sorted_tuples(plans.revenue_scenario_status(spark, folder)) == [
        ("absent", "failed", "no_predictions", 0, 0),
        ("good", "ok", None, 3, 0),
        ("unlisted", "failed", "no_listed_models", 0, 0),
        ("unmatched", "failed", "missing_inputs", 4, 1),
    ]


def test_blended_revenue_combines_trailing_mean_and_spot_price(spark, folder):
    revenue_df = plans.asset_revenue(spark, folder).filter(
        "fixed_share_assumption = 0.8D"
    )
    actual = to_sorted_tuples(
        revenue_df,
        revenue.FIXED_PRICE,
        revenue.ACTUAL_REVENUE,
        "revenue_error_gbp_blended",
    )
    np.testing.assert_allclose(actual, [(30, 300, 30), (45, 480, 48), (60, 660, 66)])


def test_runs_are_pooled_within_and_shared_across_revenue_scenarios(spark, folder):
    row = {
        "asset_id": "A",
        "date": month(72),
        "model": "Ridge",
        "stage": "test",
        "prediction": 0.5,
    }
    store(
        folder, FORECASTS, [{**row, "scenario": name} for name in ("one", "one", "two")]
    )
    store(
        folder,
        REVENUE_SCENARIOS,
        listings(("x", "one", "Ridge"), ("x", "two", "Ridge"), ("y", "two", "Ridge")),
    )
    actual = to_sorted_tuples(
        plans.portfolio_revenue(spark, folder),
        "revenue_scenario",
        "asset_rows",
        revenue.PREDICTED_REVENUE,
    )
    assert (
        actual
        == [("x", 3, pytest.approx(1800))] * 3 + [("y", 1, pytest.approx(600))] * 3
    )


def test_sensitivity_computes_revenue_for_each_assumption(spark, folder):
    sensitivity_df = CASE.of(plans.revenue_assumption_sensitivity(spark, folder))
    actual = {
        name: row.actual_revenue_gbp_blended
        for name, row in index_by_key(sensitivity_df, "assumption").items()
    }
    full_history_revenue = 10 * (0.8 * 30 + 0.2 * 60) + 10 * (0.8 * 45 + 0.2 * 90)
    assert actual == pytest.approx(
        {
            "standard": 1140,
            "ownership_once": 2280,
            "full_price_history": full_history_revenue,
        }
    )


def test_revenue_job_writes_tables_and_skips_failed_scenarios(spark, folder):
    summary_df = plans.run_revenue_risk(spark, folder, folder / "out", shares=[0.8])
    assert to_sorted_tuples(
        summary_df, "revenue_scenario", "stage", "months", "rank"
    ) == [("good", "test", 2, 1)]
    output = OutputFolder(spark, folder / "out")
    expected_counts = {
        "revenue_scenario_status": 4,
        "asset_revenue": 3,
        "asset_revenue_metrics": 2,
        "portfolio_revenue": 3,
    }
    expected_counts |= {
        "portfolio_metrics": 2,
        "portfolio_risk": 6,
        "financial_summary": 1,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts
    metadata = json.loads((folder / "out" / "revenue_run.json").read_text())
    assert (
        metadata["scenarios"]["failed"],
        metadata["fixed_shares"],
        metadata["asset_revenue_rows"],
    ) == (3, [0.8], 3)


def test_fixed_price_starts_in_test_period_when_validation_is_excluded(spark, folder):
    summary_df = plans.run_revenue_risk(
        spark, folder, shares=[1], include_validation=False
    )
    assert summary_df.first().predicted_revenue_worst_month == pytest.approx(11 * 60)


def test_revenue_job_raises_when_all_scenarios_fail(spark, folder):
    store(folder, REVENUE_SCENARIOS, listings(("absent", "other", "Ridge")))
    with pytest.raises(InputError, match="no revenue scenario can be priced"):
        plans.run_revenue_risk(spark, folder, folder / "out")
    assert OutputFolder(spark, folder / "out").has("revenue_scenario_status")


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        (
            "owned_capacity_mw double, capacity_mw double, ownership_fraction double",
            (5, 1, 1),
        ),
        (
            "capacity_mw double, ownership_fraction double, ownership_pct string",
            (10, 0.5, "1%"),
        ),
        ("capacity_mw double, ownership_pct string", (10, "50%")),
        ("capacity_mw double, ownership_pct double", (10, 0.5)),
    ],
)
def test_owned_capacity_follows_column_precedence(spark, schema, row):
    panel_df = make_df(spark, schema, [row])
    assert panel_df.select(revenue.owned_capacity(panel_df)).first()[0] == 5


def test_pricing_errors_list_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="owned_capacity_mw"):
        revenue.owned_capacity(make_df(spark, "capacity_mw double", []))
    with pytest.raises(
        MissingColumnsError, match="generation_per_mw, power_price_gbp_mwh"
    ):
        revenue.build_pricing_panel(
            make_df(spark, "line_id bigint, asset_id string, date date", [])
        )


def make_monthly_df(spark, actuals, stage="test"):
    schema = f"""revenue_scenario string, {revenue.SHARE_COLUMN} double, model string, stage string,
                 {revenue.ACTUAL_REVENUE} double, {revenue.PREDICTED_REVENUE} double"""
    return make_df(
        spark,
        schema,
        [("s", 0.8, "m", stage, actual, 2 * actual) for actual in actuals],
    )


def test_pooled_revenue_metrics_for_ten_percent_overforecast(spark, folder):
    metrics_row = CASE.of(plans.asset_revenue_metrics(spark, folder)).first()
    actual = [
        metrics_row[name]
        for name in ("n", "mae", "rmse", "mape_pct", "smape_pct", "mean_bias", "corr")
    ]
    assert actual == pytest.approx(
        [2, 57, math.sqrt((48**2 + 66**2) / 2), 10, 10 / 1.05, 57, 1]
    )


def test_single_asset_contributes_all_portfolio_risk(spark, folder):
    risk_by_stage = index_by_key(
        plans.asset_risk_contributions(spark, folder).filter(
            "fixed_share_assumption = 0.8D"
        ),
        "stage",
    )
    assert risk_by_stage["test"][-4:] == pytest.approx(
        (57, math.sqrt((48**2 + 66**2) / 2), 180 / math.sqrt(2), 90)
    )
    assert risk_by_stage["validation"][-4:] == pytest.approx((30, 30, None, 0))
