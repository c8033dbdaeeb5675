import numpy as np
import pandas as pd
import pytest

from galeray.operators import features
from galeray.operators.history import Anomaly, Lag, Layout, Rolling, with_history
from tests.support import assert_same_rows, get_final_plan, make_df, month

SERIES_SCHEMA = "line_id bigint, asset_id string, date date, x double"
FEATURES = [
    Lag("x", 1),
    Lag("x", 12),
    Rolling("x", 6, 2),
    Rolling("x", 6, 3, "std"),
    Rolling("x", 12, 4),
    Anomaly("x"),
]


@pytest.fixture(scope="module")
def rows():
    """Return unordered time series with gaps, duplicate months and nulls, skewed so one asset has a third of the rows."""
    rng = np.random.default_rng(3)
    asset_ids = (
        ["hot"] * 100 + [f"A{rng.integers(12)}" for _ in range(199)] + ["single"]
    )
    values = [None if rng.random() < 0.2 else rng.normal() for _ in asset_ids]
    months = [month(index) for index in rng.integers(40, size=300).tolist()]
    return list(
        zip(rng.permutation(300).tolist(), asset_ids, months, values, strict=True)
    )


# With 16 tasks, each chunk of a series is shorter than the longest window.
@pytest.mark.parametrize(
    "layout",
    [Layout(4, in_pieces=False), Layout(2, in_pieces=True), Layout(16, in_pieces=True)],
)
def test_features_match_pandas(spark, rows, layout):
    pdf = pd.DataFrame(rows, columns=["line_id", "asset_id", "date", "x"]).sort_values(
        ["date", "line_id"]
    )
    lags = pd.concat(
        [pdf.groupby("asset_id").x.shift(offset) for offset in range(1, 13)], axis=1
    )
    six_lags = lags.iloc[:, :6]
    expected = {
        "x_lag1": lags.iloc[:, 0],
        "x_lag12": lags.iloc[:, 11],
        "x_roll6_mean": six_lags.mean(axis=1).where(six_lags.count(axis=1) >= 2),
        "x_roll6_std": six_lags.std(axis=1).where(six_lags.count(axis=1) >= 3),
        "x_roll12_mean": lags.mean(axis=1).where(lags.count(axis=1) >= 4),
        "x_anomaly": pdf.x
        - pdf.groupby(["asset_id", pdf.date.map(lambda day: day.month)]).x.transform(
            "mean"
        ),
    }
    actual = with_history(
        make_df(spark, SERIES_SCHEMA, rows), FEATURES, layout=layout
    ).toPandas()
    actual = actual.sort_values(["date", "line_id"])
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-12, err_msg=name)


def test_layout_splits_series_above_length_threshold(spark, rows):
    panel_df = make_df(spark, SERIES_SCHEMA, rows)
    assert Layout.suiting(panel_df, longest_whole=99).in_pieces
    assert not Layout.suiting(panel_df, longest_whole=100).in_pieces


def test_all_features_share_one_shuffle(spark, rows):
    assert (
        get_final_plan(
            with_history(make_df(spark, SERIES_SCHEMA, rows), FEATURES)
        ).count("Exchange ")
        == 1
    )


def test_future_rows_do_not_leak_into_trailing_features_or_normals_with_cutoff(
    spark, rows
):
    feature_specs = [*FEATURES[:-1], Anomaly("x", normals_until=month(23))]
    modified_rows = [
        (line_id, asset_id, day, 1e6 if day > month(23) else x)
        for line_id, asset_id, day, x in rows
    ]
    before_df, after_df = (
        with_history(make_df(spark, SERIES_SCHEMA, data), feature_specs).where(
            "year(date) < 2020"
        )
        for data in (rows, modified_rows)
    )
    assert_same_rows(before_df, after_df)


def test_feature_sets_are_nested_and_exclude_capacity_ownership_and_price():
    core, extended, autoreg = (
        set(features.NUMERIC_FEATURES[name]) for name in ("core", "extended", "autoreg")
    )
    assert (len(core), len(extended), len(autoreg)) == (25, 72, 74)
    assert core < extended < autoreg
    assert not [
        name
        for name in autoreg
        if any(keyword in name for keyword in ("capacity", "ownership", "price"))
    ]


def test_null_weather_values_propagate_to_derived_terms(spark):
    schema = "technology string, temp_2m_c double, precip_mm double, solar_radiation_j_m2 double, wind_speed_10m double"
    panel_df = make_df(
        spark, schema, [("solar", None, 2, -5, 3), ("solar", 1, 2, None, 3)]
    )
    first, second = features.with_terms(
        panel_df, features.INTERACTIONS | features.NONLINEAR_TERMS
    ).collect()
    assert (
        first["temp_2m_c__x__tech_onshore_wind"],
        first["precip_mm__x__tech_onshore_wind"],
    ) == (None, 0)
    assert (first.log_solar_radiation, second.log_solar_radiation) == (0, None)
