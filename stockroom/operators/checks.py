"""Constraint checks (not-null, unique, foreign key), each as one distributed aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, one column: the number of rows in which any of ``columns`` is NULL."""
    if not columns:
        return df.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return df.agg(F.count_if(any_null).cast("long").alias("violations"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The non-NULL key values held by more than one row, with their row counts."""
    return (
        df.select(*keys)
        .dropna(how="any", subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign key values of ``child`` with no parent row, with how many child rows hold them.

    The child is first reduced to its distinct key values (a partial
    aggregate), so the anti join only sees one row per value.
    """
    values = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return values.join(parents, fk, "left_anti")


def count_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row, one column: child rows whose non-NULL ``fk`` has no parent."""
    return orphan_keys(child, fk, parent, pk).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations")
    )
