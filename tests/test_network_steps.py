"""Tests for the data read by each neural network training step."""

import numpy as np
import pytest

from galeray.models import passes
from tests.fitting import Problem, make_synthetic_rows


def test_steps_read_only_their_encoded_batch_and_cache_is_released(spark, monkeypatch):
    reads, original_totals = [], passes.Tiles.totals

    def spy_totals(tiles, aggregations):
        part_columns = [
            name for name in tiles.rows.columns if name not in ("lane", "design")
        ]
        reads.append(
            (
                part_columns,
                sum(
                    len(values)
                    for row in tiles.rows.select(*part_columns).collect()
                    for values in row
                ),
            )
        )
        return original_totals(tiles, aggregations)

    monkeypatch.setattr("galeray.models.store.shard_count", lambda *_: 2)
    problem = Problem.of(spark, make_synthetic_rows(3000))
    persisted_before = set(spark._jsc.getPersistentRDDs())
    monkeypatch.setattr(passes.Tiles, "totals", spy_totals)
    problem.fit("MLP", {"max_passes": 1})
    assert [part_columns for part_columns, _ in reads] == [
        ["part_0", "part_3"],
        ["part_1"],
        ["part_2"],
        ["part_0", "part_3"],
    ]
    assert sum(size for _, size in reads[:3]) < 3 * problem.later.target.count * (
        problem.later.encoder.width + 1
    )
    assert set(spark._jsc.getPersistentRDDs()) <= persisted_before
