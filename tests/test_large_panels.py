"""Tests that per-task work and input size stay bounded as the panel grows."""

import pytest

from galeray.models import store


@pytest.mark.parametrize("rows", [7_200_000, 43_000_000, 10**10])
def test_shard_size_is_bounded_and_shard_count_is_multiple_of_cores(rows):
    num_shards = store.shard_count(rows, designs=2, cores=12)
    assert rows / num_shards < 550_000 and num_shards % 12 == 0
