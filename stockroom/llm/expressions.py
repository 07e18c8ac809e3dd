"""Column expressions shared by the operators that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often and however deep ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of characters that match ``separators``."""
    return F.array_remove(F.split(text, separators), "")


def window_starts(n_words: Column, size: int) -> Column:
    """1, 2, … up to the last word that begins a window of ``size`` words; empty if there is none."""
    return F.when(n_words >= size, F.sequence(F.lit(1), n_words - (size - 1))).otherwise(F.array().cast("array<int>"))


def covered(starts: Column, size: Column | int) -> Column:
    """How many positions the windows of ``size`` positions beginning at the distinct, rising ``starts`` cover."""
    return let(starts, lambda s: F.aggregate(
        s, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, x: F.struct((a["n"] + x + size - F.greatest(a["end"], x.cast("long"))).alias("n"), (x + size).cast("long").alias("end")),
        lambda a: a["n"]))
