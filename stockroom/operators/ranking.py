"""Top-k selection: global and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; ties beyond the k-th row are cut.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, never as a full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank``.

    A ``row_number() <= k`` filter is planned with a partial group limit
    before the shuffle, so a group with many rows sends at most ``k`` rows
    per map task.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
