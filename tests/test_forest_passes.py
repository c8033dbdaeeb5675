"""Tests for forest training passes over blocks with many rows per node."""

import numpy as np
import pytest

from galeray.functions.arrays import bins_of
from tests.fitting import Problem, make_synthetic_rows


@pytest.fixture(scope="module")
def problem(spark):
    return Problem.of(spark, make_synthetic_rows(1500))


@pytest.mark.parametrize("count", [0, 1, 16, 127, 128, 255])
def test_bin_indices_match_searchsorted(count):
    rng = np.random.default_rng(count)
    edges = np.sort(rng.integers(0, 99, count) / 2)
    values = np.append(rng.integers(-9, 220, 5000) / 4, np.inf)
    np.testing.assert_array_equal(
        bins_of(edges, values), np.searchsorted(edges, values)
    )
