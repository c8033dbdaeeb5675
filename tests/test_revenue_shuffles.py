"""Tests that only the forecasts used for pricing are shuffled."""

import re

import pytest

from galeray.operators import joins, revenue
from galeray.plans import revenue as plans
from galeray.sources.schemas import ASSET_MONTHS, FORECASTS, REVENUE_SCENARIOS
from tests.support import get_final_plan, month, store, to_sorted_tuples


@pytest.fixture
def folder(tmp_path):
    """Write four months of data for one synthetic plant, forecast by 50 models with only one in a revenue scenario."""
    plant = {
        "asset_id": "A",
        "capacity_mw": 2,
        "ownership_fraction": 0.5,
        "generation_per_mw": 1,
    }
    panel = [
        {**plant, "line_id": i, "date": month(i), "power_price_gbp_mwh": 10}
        for i in range(4)
    ]
    base_forecast = {
        "asset_id": "A",
        "scenario": "run",
        "stage": "test",
        "prediction": 2,
    }
    store(tmp_path, ASSET_MONTHS, panel)
    store(
        tmp_path,
        FORECASTS,
        [
            {**base_forecast, "date": month(i % 4), "model": f"M{i // 4}"}
            for i in range(200)
        ],
    )
    store(
        tmp_path,
        REVENUE_SCENARIOS,
        [{"revenue_scenario": "quote", "scenario": "run", "model": "M7"}],
    )
    return tmp_path


def record_join_row_counts(monkeypatch, module):
    """Patch the skew-safe join in `module` and return a list that records the left-side row count of each call."""
    row_counts = []

    def spy_join(left_df, *args):
        row_counts.append(left_df.count())
        return joins.balanced_join(left_df, *args)

    monkeypatch.setattr(module, "balanced_join", spy_join)
    return row_counts


@pytest.mark.parametrize(("words", "most"), [(1, 1000), (1 << 18, 102)])
def test_bloom_prefilter_keeps_each_matching_row_once_at_any_size(spark, words, most):
    filtered_rows = to_sorted_tuples(
        joins.bloom_prefilter(
            spark.range(1000), spark.range(0, 1000, 10), ["id"], words
        )
    )
    assert [key for (key,) in filtered_rows if key % 10 == 0] == list(
        range(0, 1000, 10)
    )
    assert len(filtered_rows) <= most


def test_unlisted_forecasts_are_filtered_before_joins(spark, folder, monkeypatch):
    row_counts = record_join_row_counts(monkeypatch, revenue)
    assert (
        to_sorted_tuples(plans.asset_revenue_metrics(spark, folder), "n", "mae")
        == [(4, pytest.approx(10))] * 3
    )
    assert set(row_counts) == {4}


def test_asset_rows_are_joined_to_weights_once_for_all_shares(
    spark, folder, monkeypatch
):
    row_counts = record_join_row_counts(monkeypatch, plans.risk)
    actual = to_sorted_tuples(
        plans.asset_risk_contributions(spark, folder),
        revenue.SHARE_COLUMN,
        "bias_contribution",
    )
    assert actual == [(share, pytest.approx(10)) for share in revenue.FIXED_SHARES]
    assert row_counts == [4]


def test_sensitivity_does_not_shuffle_unlisted_forecasts(spark, folder, monkeypatch):
    row_counts = record_join_row_counts(monkeypatch, revenue)
    assert plans.revenue_assumption_sensitivity(spark, folder).count() == 9
    assert set(row_counts) == {4}


def test_all_assumptions_share_one_forecast_shuffle(
    spark, configured, folder, monkeypatch
):
    executed_plans = []
    original_checkpointed = plans.checkpointed
    monkeypatch.setattr(
        plans,
        "checkpointed",
        lambda df: executed_plans.append(get_final_plan(df))
        or original_checkpointed(df),
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert plans.revenue_assumption_sensitivity(spark, folder).count() == 9
    assert (
        len(re.findall(r"FileScan \w+ \[[^]]*\bprediction#", "".join(executed_plans)))
        == 1
    )
