"""Tables that grow together: rows added to several tables become visible at once.

Each addition writes its rows to a folder of its own and then adds one line to a
log, which is what makes them part of the tables. Readers follow the log, so an
addition that was stopped half-way counts as never begun and can be repeated.
Existing files are never rewritten. There must be one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.concurrent import run_all
from stockroom.sources.sinks import read_if_exists


def _additions(spark: SparkSession, target: str) -> list[str]:
    """The folders of all complete additions, oldest first."""
    log = read_if_exists(spark, f"{target}/log")
    return [] if log is None else [f"{target}/additions/{r.addition}" for r in log.orderBy("number").collect()]


def append_tables(tables: dict[str, DataFrame], target: str) -> None:
    """Add rows to all of ``tables`` in one step; tables that don't exist yet begin with them."""
    spark = next(iter(tables.values())).sparkSession
    root, addition = target.rstrip("/"), uuid.uuid4().hex
    run_all([lambda n=n, df=df: df.write.parquet(f"{root}/additions/{addition}/{n}") for n, df in tables.items()])
    number = len(_additions(spark, root)) + 1
    spark.createDataFrame([(number, addition)], "number long, addition string").coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_tables(spark: SparkSession, target: str, names: tuple[str, ...]) -> dict[str, DataFrame] | None:
    """The named tables with all rows added so far, or None if nothing was added yet.

    Every addition must hold every one of these tables, be it without rows.
    """
    folders = _additions(spark, target.rstrip("/"))
    return {n: spark.read.parquet(*(f"{folder}/{n}" for folder in folders)) for n in names} if folders else None
