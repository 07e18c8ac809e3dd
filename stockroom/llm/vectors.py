"""Number vectors in Arrow columns: which rows are usable, whole-number matrices, and packed rows of many vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def widest(rows: DataFrame, column: str) -> int:
    """The length of the longest vector, 0 without rows."""
    return rows.agg(F.max(F.size(column))).first()[0] or 0


def whole_numbers(column: pa.Array, scale: int, width: int, most: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row per vector, in 64 bits.

    Shorter vectors end in zeros, and numbers beyond ``most`` are set to it.
    """
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = np.clip(values, -most, most)
    return out


def to_bytes(matrix: np.ndarray) -> tuple[int, bytes]:
    """Whole numbers in as few bytes each as they all need, and that number of bytes."""
    size = np.result_type(np.min_scalar_type(-int(np.abs(matrix).max(initial=0)) - 1), np.int8).itemsize
    return size, np.ascontiguousarray(matrix, f"<i{size}").tobytes()


def from_bytes(size: int, data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{size}").reshape(-1, width)
