"""Tests with hand-computed expected values for results that are otherwise only checked against SQL."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from galeray.plans import features, weather
from galeray.sources.grids import GENERAL, LAND
from galeray.sources.schemas import LAND_GRID
from tests.support import month, store, to_sorted_tuples

MIDNIGHT = datetime(2020, 1, 1)
MORNING = datetime(2020, 1, 1, 6)
LONG_AGO = datetime(1999, 1, 1)


def test_grid_parts_join_on_exact_coordinates_and_any_non_missing_value_makes_cell_valid(
    spark, tmp_path
):
    cell = {"latitude": 1, "longitude": 359}
    grid_parts = {
        "instant": [
            {"valid_time": MIDNIGHT, "lat": 1, "lon": 359, "t2m": 280, "u10": math.nan}
        ],
        "accum": [
            {**cell, "valid_time": MIDNIGHT, "mean_total_precipitation": 0.5},
            {**cell, "valid_time": MORNING},
        ],
    }
    for name, rows in grid_parts.items():
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / f"general_grid_{name}.parquet"
        )
    land_rows = [
        {**cell, "valid_time": LONG_AGO, "v10": 0},
        {**cell, "latitude": 2, "valid_time": MIDNIGHT, "tp": math.nan},
    ]
    store(tmp_path, LAND_GRID, land_rows)

    combined_rows = to_sorted_tuples(
        weather.combine_general_grid(spark, tmp_path),
        "valid_time",
        "longitude",
        "t2m",
        "tp",
        "u10",
    )
    assert combined_rows == [
        (MIDNIGHT, 359, 280, 0.5, None),
        (MORNING, 359, None, None, None),
    ]
    validity_df = weather.grid_cell_validity(spark, tmp_path)
    assert to_sorted_tuples(
        validity_df,
        "source_dataset",
        "latitude",
        "time_steps",
        "usable_steps",
        "is_valid",
    ) == [
        (GENERAL, 1, 2, 1, True),
        (LAND, 1, 1, 1, True),
        (LAND, 2, 1, 0, False),
    ]
