"""Lookup joins that broadcast the lookup side only behind a size check.

The check counts the lookup's rows and measures their bytes (an action, so the
lookup should be cheap to read: stored, checkpointed, or a small aggregate).
Within both limits the lookup is broadcast; beyond them the join stays a
shuffle join, where adaptive execution splits skewed keys at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.concurrent import run_all

# Default limits; the session settings stockroom.broadcast.maxRows and
# stockroom.broadcast.maxBytes override them.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Bytes that a row takes beside its values.
_ROW_BYTES = 16


def _value_bytes(value: Column, dtype: T.DataType) -> Column:
    """The bytes that a value takes in memory; texts and arrays are measured."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(8).cast("long"), lambda n, x: n + _value_bytes(x, dtype.elementType)), F.lit(8).cast("long"))
    if isinstance(dtype, T.StructType):
        return sum((_value_bytes(value[f.name], f.dataType) for f in dtype.fields), F.lit(8).cast("long"))
    return F.lit(16 if isinstance(dtype, T.DecimalType) else 8).cast("long")


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and the bytes that they take in memory, taken in one job."""
    row = sum((_value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields), F.lit(_ROW_BYTES).cast("long"))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row)).first()
    return rows, size or 0


def _limits(df: DataFrame) -> tuple[int, int]:
    conf = df.sparkSession.conf
    rows = int(conf.get("stockroom.broadcast.maxRows", None) or BROADCAST_ROW_LIMIT)
    size = int(conf.get("stockroom.broadcast.maxBytes", None) or BROADCAST_BYTE_LIMIT)
    return rows, size


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether the measured size of a lookup is within both broadcast limits."""
    max_rows, max_bytes = _limits(lookup)
    rows, size = measure(lookup)
    return rows <= max_rows and size <= max_bytes


def lookup_join(fact: DataFrame, lookup: DataFrame, on: str | Sequence[str] | object,
                how: str = "inner") -> DataFrame:
    """Join ``fact`` to ``lookup``, broadcasting ``lookup`` only if its measured size is within the limits."""
    return fact.join(F.broadcast(lookup) if fits_broadcast(lookup) else lookup, on, how)


def lookup_joins(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str | Sequence[str]]],
                 how: str = "inner") -> DataFrame:
    """Join ``fact`` to several lookups in turn; they are measured as concurrent jobs."""
    small = run_all([lambda lk=lk: fits_broadcast(lk) for lk, _ in lookups])
    for (lookup, on), fits in zip(lookups, small):
        fact = fact.join(F.broadcast(lookup) if fits else lookup, on, how)
    return fact
