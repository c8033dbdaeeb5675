"""Conversions of numeric arrays between Spark, Arrow and NumPy."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import galeray

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(galeray)


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix, mapping null to NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def double_array_literal(values: Iterable[float]) -> str:
    """Format values as a SQL array literal of doubles at full precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
