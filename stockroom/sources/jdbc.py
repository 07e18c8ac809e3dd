"""Reading a relational table in parallel slices over JDBC.

Spark issues one query per slice, ``WHERE column >= lo AND column < hi``,
with the first slice also taking NULLs and values below the lower bound and
the last slice values above the upper bound, so together the slices return
every row exactly once. The bounds only shape the slices; they filter
nothing. Without a slicing column the table is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.schemas import FEED_SCHEMA
from stockroom.sources.tables import conform


def slice_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, read with one pushed-down aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, slices: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """The whole table, in ``slices`` parallel reads over the numeric ``column`` when one is given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = slice_bounds(spark, url, table, column, props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, slices), properties=props)


def extract_feed(spark: SparkSession, url: str, table: str, target: str, properties: dict | None = None,
                 column: str = "sale_customer_id", slices: int = 8) -> DataFrame:
    """Land the feed table unchanged as Parquet at ``target``, typed as the feed; returns the landed rows."""
    feed = conform(read_jdbc(spark, url, table, properties, column, slices), FEED_SCHEMA)
    feed.write.mode("overwrite").parquet(target)
    return conform(spark.read.parquet(target), FEED_SCHEMA).select([F.col(f.name) for f in FEED_SCHEMA.fields])
