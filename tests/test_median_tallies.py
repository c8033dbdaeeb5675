import numpy as np
import pyarrow as pa

from galeray.operators import medians


def test_task_emits_each_bucket_once_across_batches():
    batch = pa.record_batch(
        {
            "values": [[value] for value in np.arange(100.0)],
            "memberships": [[True]] * 100,
        }
    )
    bracket = medians._MedianBracket(low=40, high=59, size=600, total=3000)
    histogram = pa.Table.from_batches(
        medians._compute_histograms({0: bracket}, 2, 0, iter([batch] * 30))
    ).to_pydict()
    assert histogram["bucket"] == [-np.inf, 0, 1, 2]
    assert histogram["size"] == [1200, 300, 270, 30]
