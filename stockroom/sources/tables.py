"""Parquet tables in a folder, one file or folder per table (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.schemas import FEED_SCHEMA, RECORDS_SCHEMA


def table_path(folder: str, name: str) -> str:
    """The Parquet location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns, order and types.

    Columns are matched by name; a declared column the frame lacks becomes a
    typed NULL. Casts that are already satisfied are removed by the optimizer.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The typed 50-column sales feed."""
    return conform(read_table(spark, folder, "sale_feed"), FEED_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table of delivered CSV records."""
    return conform(read_table(spark, folder, "feed_records"), RECORDS_SCHEMA)
