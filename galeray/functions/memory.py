"""Helpers that limit Python worker memory, since Spark reuses workers across tasks and jobs."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def returning_memory() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release freed memory to the OS on exit.

    By default they use separate allocators, and each retains the peak memory used by any task.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> Callable:
    """Wrap a `mapInArrow` function so that it runs inside `returning_memory`."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from func(batches)

    return wrapper
