"""Staging the typed feed as Parquet folders by sale year and month.

Later loads read the staged set in parallel and can prune by month. Rows
are dealt out by month before writing, so a month gets few files however the
feed is ordered; adaptive execution splits large months over several tasks. On a rerun only the months present in
the input are replaced (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.schemas import FEED_NAMES

PARTITION_COLUMNS = ("sale_year", "sale_month")


def with_partitions(feed: DataFrame) -> DataFrame:
    """The feed with its sale year and month as partition columns."""
    return feed.select(*FEED_NAMES, F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))


def stage_feed(feed: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the feed under ``path``/sale_year=Y/sale_month=M; NULL dates go to one NULL partition."""
    months = with_partitions(feed).hint("rebalance", *(F.col(c) for c in PARTITION_COLUMNS))
    (
        months.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_staged(spark, path: str) -> DataFrame:
    """The staged set read back with the feed's 50 columns."""
    return spark.read.parquet(path).select(*FEED_NAMES)


def stage_feed_parquet(feed: DataFrame, path: str) -> DataFrame:
    """Stage the feed and return the staged set's partitions with their row counts.

    The counts are read from the written folders, so they show what was
    actually stored.
    """
    stage_feed(feed, path)
    written = feed.sparkSession.read.parquet(path)
    return written.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
