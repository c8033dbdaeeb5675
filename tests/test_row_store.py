"""Tests for the shared row store, its category vocabulary and the aggregation passes over it."""

import os
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from galeray.errors import InputError
from galeray.models import passes, store
from galeray.models.passes import Cost, Measure, assign_lanes
from galeray.models.preprocessing import FeatureTable
from galeray.operators.numbering import with_group_position
from galeray.sources.workspace import (
    checkpointed,
    delete_checkpoint,
    get_checkpoint_folder,
)
from tests.fitting import (
    Problem,
    collect_targets_and_forecasts,
    make_synthetic_rows,
    collect_weights,
)
from tests.support import make_df, to_sorted_tuples


@pytest.fixture(scope="module")
def problem(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "shard_count", lambda *_: 5)
        return Problem.of(spark, make_synthetic_rows(2000))


def test_group_position_is_consecutive_across_range_partitions(spark, configured):
    rows = [("hot", value) for value in range(300)] + [
        ("cold", 7),
        ("cold", None),
        ("last", 1),
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = to_sorted_tuples(
            with_group_position(
                make_df(spark, "key string, value int", rows[::-1]), ["key"], ["value"]
            )
        )
    assert actual == [
        ("cold", None, 0),
        ("cold", 7, 1),
        *(("hot", i, i) for i in range(300)),
        ("last", 1, 0),
    ]


def test_encoder_ignores_all_null_features_and_unseen_categories(problem):
    assert list(collect_weights(problem.fit("Ridge"), "coefficient")) == [
        *("num__latitude", "num__precip_mm", "num__wind_speed_10m"),
        *(
            "cat__country_Aland",
            "cat__country_Bland",
            "cat__technology_onshore_wind",
            "cat__technology_solar",
        ),
    ]
    assert problem.later.encoder.scales[0] == 1

    def build_input_matrix(design, partition):
        inputs = np.full((2000, design.encoder.width), 0.0)
        for block in design.scoring(partition).blocks():
            inputs[np.ix_(block.lines, block.columns)] = block.inputs
        return inputs

    (inputs,) = problem.store.totals(
        [Measure(partial(build_input_matrix, problem.later), Cost(1, 1))]
    )
    indicators = {
        (country, *inputs[line_id, 3:5])
        for line_id, _, day, _, country, *_ in make_synthetic_rows(2000)
        if day.year > 2022
    }
    assert indicators == {
        ("Aland", 1, 0),
        (None, 1, 0),
        ("Bland", 0, 1),
        ("Newland", 0, 0),
    }


def test_future_rows_do_not_leak_into_encoder(spark, problem):
    modified_rows = [
        (*row[:4], "Aa", 1e9, 1e9, 1e9, 1e9, 1e9) if row[2].year > 2022 else row
        for row in make_synthetic_rows(2000)
    ]
    modified_problem = Problem.of(spark, modified_rows)
    before = problem.later.encoder
    after = modified_problem.later.encoder
    assert (before.bounds, problem.later.target.median) == (
        after.bounds,
        modified_problem.later.target.median,
    )
    for name in ("medians", "centres", "scales"):
        np.testing.assert_allclose(getattr(before, name), getattr(after, name))
    actual, expected = (
        collect_weights(variant.fit("Ridge"), "coefficient")
        for variant in (modified_problem, problem)
    )
    assert actual == pytest.approx(expected)


def test_design_without_training_rows_raises(spark):
    with pytest.raises(InputError, match="no rows to learn from"):
        Problem.of(
            spark, [row for row in make_synthetic_rows(100) if row[2].year > 2022]
        )


def test_all_models_fit_high_cardinality_category_without_collecting_it_to_driver(
    spark, monkeypatch
):
    collected = []
    for action in ("collect", "toArrow"):
        original = getattr(DataFrame, action)
        monkeypatch.setattr(
            DataFrame,
            action,
            lambda df, original=original: collected.append(original(df))
            or collected[-1],
        )
    panel_df = spark.range(115_000).selectExpr(
        "id AS line_id",
        "'A' AS asset_id",
        "if(id < 112000, DATE'2020-01-01', DATE'2023-01-01') AS date",
        "if(id % 10 = 0, 'Rich', 'C' || id) AS country",
        "double(id % 7) AS precip_mm",
        "if(id % 10 = 0, 9D, 0D) AS generation_per_mw",
    )
    wide_problem = Problem.on(FeatureTable.store(panel_df))
    assert wide_problem.later.encoder.width > 100_000
    params_by_model = {
        "Ridge": {},
        "ElasticNet": {},
        "ExtraTrees": {"trees": 1, "max_depth": 1, "inputs_per_split": 1.0},
        "RandomForest": {"trees": 1, "max_depth": 1, "inputs_per_split": 1.0},
        "HistGradientBoosting": {"trees": 1, "max_depth": 1, "learning_rate": 1.0},
        "MLP": {"hidden_layers": (8,), "learning_rate": 0.1, "max_passes": 4},
    }
    fitted_models = {
        name: wide_problem.fit(name, params) for name, params in params_by_model.items()
    }
    assert max(map(len, collected)) < 100
    for name, model in fitted_models.items():
        targets, (forecasts,) = collect_targets_and_forecasts(model)
        assert np.corrcoef(targets, forecasts)[0, 1] > 0.8, name
    assert (
        fitted_models["ExtraTrees"].weights.filter("importance > 0").first().feature
        == "cat__country_Rich"
    )


@pytest.mark.parametrize(
    ("fan_in", "fetched_numbers"), [(16, 1000), (16, 0), (2, 0), (2, 20)]
)
def test_totals_are_independent_of_aggregation_tree_shape(
    problem, monkeypatch, fan_in, fetched_numbers
):
    def count_and_sum_powers(exponent, partition):
        return np.array(
            [
                [len(partition.records)],
                [-(partition.records["line_id"] ** exponent).sum()],
            ]
        )

    def get_max_line_id(partition):
        return partition.records["line_id"].max(initial=0, keepdims=True)

    monkeypatch.setattr(passes, "FAN_IN", fan_in)
    monkeypatch.setattr(passes, "FETCHED_NUMBERS", fetched_numbers)
    aggregations = [
        Measure(
            partial(count_and_sum_powers, exponent), Cost(2, 1e9), np.ndarray.tolist
        )
        for exponent in (0, 1, 3)
    ]
    actual = problem.store.totals(
        [
            *aggregations,
            Measure(get_max_line_id, Cost(1, 1e9), np.ndarray.item, np.maximum),
        ]
    )
    assert actual == [
        *(
            [[2000], [-sum(line_id**exponent for line_id in range(2000))]]
            for exponent in (0, 1, 3)
        ),
        1999,
    ]


def test_pass_reads_only_requested_slices(problem):
    def count_by_slice(partition):
        return np.bincount(get_slice_ids(partition.records["line_id"]), minlength=10)

    get_slice_ids = store.slices_of
    (counts,) = problem.store.totals(
        [Measure(count_by_slice, Cost(10, 1), slices=(2, 7))]
    )
    assert np.flatnonzero(counts).tolist() == [2, 7] and 150 < counts[2] < 250


def test_assign_lanes_balances_work_and_bounds_aggregate_size_per_task():
    heavy_costs = [Cost(10, work * 1e9) for work in (9, 1, 4, 5, 3, 6)]
    assert sorted(
        sum(heavy_costs[fit_index].work for fit_index in lane)
        for lane in assign_lanes(heavy_costs, shards=4, cores=8)
    ) == [14e9, 14e9]
    assert (
        assign_lanes(heavy_costs, shards=100, cores=8)
        == assign_lanes([Cost(10, 1)] * 6, shards=1, cores=8)
        == [list(range(6))]
    )
    lanes = assign_lanes(
        [Cost(passes.TASK_NUMBERS // 2, 2**power) for power in range(9)],
        shards=100,
        cores=8,
    )
    assert max(map(len, lanes)) == 2 and sorted(
        fit_index for lane in lanes for fit_index in lane
    ) == list(range(9))


def test_shard_count_uses_idle_cores_and_bounds_shard_size():
    assert [
        store.shard_count(num_rows, 2, 8) for num_rows in (0, 700, 72_000, 10**6)
    ] == [4, 4, 4, 8]
    assert [
        store.shard_count(num_rows, 42, 8) for num_rows in (20_000, 20_001, 72_000)
    ] == [1, 2, 4]
    assert store.shard_count(10**11, 42, 4000) * store.MOST_SHARD_ROWS >= 10**11


def test_passes_do_not_modify_session_conf(spark, problem):
    conf_before = spark.conf.getAll
    problem.fit("Ridge")
    assert (
        spark.conf.getAll == conf_before
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_delete_checkpoint_removes_only_its_own_files(spark):
    def list_checkpoint_files():
        return {
            f"{folder}/{name}"
            for folder, _, names in os.walk(get_checkpoint_folder(spark))
            for name in names
        }

    retained_df = checkpointed(spark.range(5))
    files_before = list_checkpoint_files()
    delete_checkpoint(checkpointed(retained_df.filter(F.col("id") > 1)))
    assert list_checkpoint_files() <= files_before and retained_df.count() == 5
