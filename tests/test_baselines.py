from datetime import date

import pytest
from galeray.operators import scenarios
from tests.support import make_df, index_by_key, month, to_sorted_tuples


def make_fleet_df(spark, months_by_technology):
    rows = [
        (technology, technology, month(index))
        for technology, months in months_by_technology.items()
        for index in months
    ]
    return make_df(spark, "asset_id string, technology string, date date", rows)


def test_small_scenarios_are_skipped_with_a_reason(spark):
    panel_df = make_fleet_df(
        spark,
        {"solar": range(84), "onshore_wind": range(37, 84), "offshore_wind": range(72)},
    )
    audit_by_scenario = index_by_key(
        scenarios.expand_by_scenario(scenarios.compute_cohort_sizes(panel_df)),
        "scenario",
    )
    assert {
        name: row.reason
        for name, row in audit_by_scenario.items()
        if row.status == "skipped"
    } == {
        "main_extended_onshore_wind": "too few rows",
        "main_extended_offshore_wind": "empty split",
    }
    for name, row in audit_by_scenario.items():
        assert scenarios.get_scenario(name).labels.items() <= row.asDict().items()


def test_empty_panel_still_lists_fleet_scenarios(spark):
    audit_df = scenarios.expand_by_scenario(
        scenarios.compute_cohort_sizes(make_fleet_df(spark, {}))
    )
    assert (
        to_sorted_tuples(audit_df, "train_rows", "reason") == [(0, "empty split")] * 4
    )


@pytest.mark.parametrize(
    ("months", "sizes"),
    [
        (range(84), [(16, 14), (30, 14), (44, 14), (58, 14)]),
        ([0, 5, 6, 20, 40, 41], [(2, 1), (3, 1), (4, 1), (5, 1)]),
        (range(5), []),
    ],
)
def test_expanding_window_folds_use_only_observed_months(spark, months, sizes):
    folds_df = scenarios.build_cohort_folds(
        make_fleet_df(spark, {"solar": months})
    ).filter("subset = 'technology_solar'")
    assert to_sorted_tuples(folds_df, "train_rows", "valid_rows") == sizes
    assert folds_df.filter("train_end >= valid_start").isEmpty()
