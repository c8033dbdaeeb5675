import math
import random
from datetime import UTC, date, datetime
from itertools import product

import pytest

from galeray.errors import MissingColumnsError
from galeray.operators import cells, climate
from galeray.sources.grids import GENERAL, LAND, Grids, canonical_grid
from tests.support import assert_same_rows, make_df, index_by_key, to_sorted_tuples

ASSET_SCHEMA = "asset_id string, technology string, latitude double, longitude double"
CELL_SCHEMA = (
    "source_dataset string, latitude double, longitude double, is_valid boolean"
)
JANUARY = datetime(2020, 1, 1)


def test_column_aliases_normalize_to_same_grid(spark):
    schema = "valid_time timestamp_ntz, latitude double, longitude double, t2m double"
    standard_df = make_df(spark, schema, [(JANUARY, 1, 2, 280)])
    aliased_df = make_df(
        spark,
        "Time timestamp, lat int, lon int, `old 2m_temperature` double, `Mean.2M_Temperature` float, tp double",
        [(JANUARY.replace(tzinfo=UTC), 1, 2, 0, 280, math.nan)],
    )
    assert_same_rows(canonical_grid(aliased_df), canonical_grid(standard_df))
    (row,) = climate.convert_to_model_units(canonical_grid(aliased_df)).collect()
    assert (row.date, row.temp_2m_c, row.wind_speed_10m) == (
        date(2020, 1, 1),
        pytest.approx(6.85),
        None,
    )


def test_grid_requires_time_column(spark):
    with pytest.raises(MissingColumnsError, match="valid_time or time"):
        canonical_grid(make_df(spark, "lat double, lon double, t2m double", []))


def test_fallback_prefers_inner_ring_over_nearer_cell(spark):
    grid = [
        (LAND, lat, lon, (lat, lon) in {(9, 9), (12, 10)})
        for lat, lon in product(range(7, 14), repeat=2)
    ]
    selection_df = cells.select_cells(
        make_df(spark, ASSET_SCHEMA, [("A", None, 10.45, 10)]),
        make_df(spark, CELL_SCHEMA, grid),
    )
    assert to_sorted_tuples(selection_df) == [
        ("A", LAND, 9, 9, "fallback_valid_cell_r1")
    ]


def test_asset_with_empty_grid_gets_null_coordinates(spark):
    assets_df = make_df(spark, ASSET_SCHEMA, [("A", "offshore_wind", 1, 1)])
    selection_df = cells.select_cells(
        assets_df, make_df(spark, CELL_SCHEMA, [(LAND, 1, 1, True)])
    )
    assert to_sorted_tuples(selection_df) == [
        ("A", GENERAL, None, None, "nearest_era5_all_nan")
    ]


def brute_force_select_cell(technology, lat, lon, grid):
    source = GENERAL if "offshore" in (technology or "").lower() else LAND
    validity_by_cell = {
        (y, x): is_valid for dataset, y, x, is_valid in grid if dataset == source
    }
    lats = sorted({y for y, _ in validity_by_cell})
    lons = sorted({x for _, x in validity_by_cell})
    lon = lon % 360 if lon < 0 and lons[-1] > 180 else lon
    nearest_cell = min(lats, key=lambda y: (abs(y - lat), -y)), min(
        lons, key=lambda x: (abs(x - lon), x)
    )
    if source == GENERAL:
        return (
            source,
            *nearest_cell,
            (
                "nearest_era5"
                if validity_by_cell.get(nearest_cell)
                else "nearest_era5_all_nan"
            ),
        )

    def get_ring_radius(y, x):
        return max(
            abs(lats.index(y) - lats.index(nearest_cell[0])),
            abs(lons.index(x) - lons.index(nearest_cell[1])),
        )

    candidates = [
        (get_ring_radius(y, x), math.dist((y, x), (lat, lon)), -y, x)
        for (y, x), is_valid in validity_by_cell.items()
        if is_valid
    ]
    radius, _, negated_y, x = min(candidates)
    if radius > 4:
        return source, *nearest_cell, "all_candidate_cells_nan"
    return (
        source,
        -negated_y,
        x,
        f"fallback_valid_cell_r{radius}" if radius else "nearest_era5_land",
    )


def test_cell_selection_matches_brute_force_search(spark):
    rng = random.Random(7)
    land_lats, land_lons = (
        sorted(step / 4 for step in rng.sample(range(-20, 20), 22)) for _ in range(2)
    )
    grid = [
        (LAND, y, x, rng.random() < 0.03)
        for y, x in product(land_lats, land_lons)
        if rng.random() < 0.9
    ]
    grid += [
        (GENERAL, y, x, rng.random() < 0.7)
        for y, x in product([-3, 0, 0.5, 4], [0, 1, 3.5, 357, 359.5])
    ]
    technologies = ["solar", "onshore_wind", None, "Floating OFFSHORE wind"]
    # Multiples of 1/8 degree put many assets midway between two grid points, which exercises tie-breaking.
    assets = [
        (
            f"A{i}",
            rng.choice(technologies),
            *(rng.randint(-50, 50) / 8 for _ in range(2)),
        )
        for i in range(600)
    ]
    assets += [
        ("far", "solar", 1e6, -1e6),
        ("turns", "offshore_wind", 0, -722.0),
        ("zero", "offshore_wind", -0.0, -0.0),
    ]

    selection = to_sorted_tuples(
        cells.select_cells(
            make_df(spark, ASSET_SCHEMA, assets), make_df(spark, CELL_SCHEMA, grid)
        )
    )
    assert selection == sorted(
        (asset_id, *brute_force_select_cell(*attributes, grid))
        for asset_id, *attributes in assets
    )
    assert len({note for *_, note in selection}) == 8


def test_monthly_averages_are_computed_per_column_and_joined_to_all_assets_in_skewed_cell(
    spark,
):
    rows = [
        (JANUARY, 1, 1, 273.15, None, 3, 4),
        (datetime(2020, 1, 31, 23), 1, 1, None, 7, -3, -4),
        (datetime(2017, 12, 31, 23), 1, 1, 0, 0, 0, 0),
        (JANUARY, 2, 2, 0, 0, 0, 0),
    ]
    schema = "time timestamp_ntz, lat double, lon double, t2m double, ssrd double, u10 double, v10 double"
    grid_df = Grids(canonical_grid(make_df(spark, schema, rows))).stacked()
    assets_df = make_df(
        spark, ASSET_SCHEMA, [(f"A{index}", "solar", 1, 1) for index in range(50)]
    )
    selection_df = cells.select_cells(
        assets_df, cells.get_grid_cells(grid_df)
    ).checkpoint()

    monthly_df = climate.aggregate_cell_months(
        climate.cell_weather(grid_df, selection_df)
    )
    by_asset = index_by_key(
        climate.expand_cells_to_assets(monthly_df, selection_df, assets_per_salt=4),
        "asset_id",
    )
    assert len(by_asset) == 50
    assert {
        (r.temp_2m_c, r.solar_radiation_j_m2, r.wind_speed_10m, r.source_rows)
        for r in by_asset.values()
    } == {(0, 7, 5, 2)}
