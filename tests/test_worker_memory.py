"""Tests that Python workers release memory freed by their tasks to the operating system."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from galeray.functions.arrays import configure_malloc
from galeray.functions.memory import with_memory_release, returning_memory


def get_rss_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_with_memory_release_preserves_batches_and_reduces_rss():
    peak_rss_mb = []

    def process_batches(batches):
        configure_malloc()
        temp_arrays = [np.ones(1 << 19) for _ in range(12)]
        peak_rss_mb.append(get_rss_megabytes())
        del temp_arrays
        yield from batches

    batch = pa.record_batch({"id": [1, 2]})
    assert list(with_memory_release(process_batches)(iter([batch]))) == [batch]
    assert get_rss_megabytes() < peak_rss_mb[0] - 40


def test_arrow_memory_pool_is_restored_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(RuntimeError), returning_memory():
        assert pa.default_memory_pool().backend_name == "system"
        raise RuntimeError
    assert pa.default_memory_pool().backend_name == original_backend
