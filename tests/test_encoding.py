"""Tests for feature encoding of row store records within a task."""

import tracemalloc
from datetime import date

import numpy as np
import pytest

from galeray.models import custom, huber
from galeray.models.design import Design, RowFilter
from galeray.models.preprocessing import Encoder, NumericInput, Rows
from galeray.models.store import RecordChunk

FIELD_DTYPES = {
    "line_id": "i8",
    "target": "f8",
    "numbers": "(80,)f8",
    "codes": "(1,)i4",
    "day": "i4",
    "subsets": "(1,)?",
}


@pytest.fixture
def records():
    rng = np.random.default_rng(0)
    rows = np.zeros(10_000, list(FIELD_DTYPES.items()))
    rows["line_id"], rows["numbers"] = np.arange(len(rows)), rng.normal(
        size=rows["numbers"].shape
    )
    rows["codes"], rows["subsets"] = (
        rng.integers(1, 3, (len(rows), 1)),
        rows["line_id"][:, None] % 10 > 0,
    )
    rows["numbers"][::7, 3] = np.nan
    return rows


@pytest.fixture
def design():
    inputs = [
        NumericInput(f"x{index}", index, missing=0, median=5, mean=1, scale=2)
        for index in range(1, 80)
    ]
    row_filter = RowFilter(0, date.min, date.max, needs_target=True)
    return Design(
        row_filter,
        row_filter,
        Encoder.of(inputs, np.ones(3, int), np.array([0, 3])),
        target=None,
    )


def test_encoding_peak_memory_stays_close_to_output_size(design, records):
    tracemalloc.start()
    rows = design.training(RecordChunk(records))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    train_records = records[records["line_id"] % 10 > 0]
    np.testing.assert_array_equal(rows.lines, train_records["line_id"])
    np.testing.assert_array_equal(
        rows.numbers, (np.nan_to_num(train_records["numbers"][:, 1:], nan=5) - 1) / 2
    )
    assert peak_bytes < 1.5 * rows.numbers.nbytes


def test_candidates_reuse_cached_blocks_without_sharing_mutations(
    design, records, monkeypatch
):
    block_sizes = []
    original_spelled_out = Rows.spelled_out
    chunk = RecordChunk(records)
    monkeypatch.setattr(
        Rows,
        "spelled_out",
        lambda rows: block_sizes.append(len(rows.lines)) or original_spelled_out(rows),
    )

    def double_in_place_and_sum(blocks):
        return sum(
            np.multiply(block.inputs, 2, out=block.inputs).sum() for block in blocks
        )

    first, second = (
        custom._run_training_kernel(double_in_place_and_sum, design, chunk)
        for _ in range(2)
    )
    assert first == second and sum(block_sizes) == 9_000


@pytest.mark.parametrize("delta", [0.5, np.inf])
def test_huber_derivatives_accumulate_across_blocks_with_different_categories(
    design, records, delta
):
    records["codes"][2_000:4_000] = 2
    chunk = RecordChunk(records)
    weights = np.linspace(-0.1, 0.1, design.encoder.width + 1)
    full_block = design.training(chunk).spelled_out()
    inputs = np.column_stack([full_block.inputs, np.ones(len(full_block.lines))])
    residuals = inputs @ weights - full_block.targets
    hessian = (
        inputs.T
        * np.where(np.abs(residuals) <= delta, 1, huber._MIN_CURVATURE)
        @ inputs
    )
    actual = huber._hessian_and_gradient(weights, delta, design.training_blocks(chunk))
    np.testing.assert_allclose(
        actual, [*hessian, residuals.clip(-delta, delta) @ inputs], rtol=1e-10
    )
