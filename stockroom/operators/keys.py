"""Dense surrogate keys and first-row-per-key selection, both distributed.

``surrogate_key`` numbers rows 1..n in a given order without sending all rows
to one task: the rows are range-partitioned on the ordering, sorted within
each partition and checkpointed so that the layout is fixed; each row then
gets its partition's starting offset plus its position inside the partition.
The offsets table has one row per partition, so broadcasting it is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster's ``spark.checkpoint.dir``.

    When the setting is absent, a local session uses a ``_checkpoints`` folder
    under its warehouse folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used where two branches of a plan must see exactly the same rows (for
    example sampled range boundaries) and so that a lost executor does not
    recompute the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def asc_nulls_first(columns: Sequence[str | Column]) -> list[Column]:
    """Ascending orderings with NULLs first, the order used for ties and numbering."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row in ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key carried
    by a large share of the rows does not land whole in one reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column], partitions: int | None = None,
                  offset: Column | int = 0) -> DataFrame:
    """Prepend a bigint column ``name`` numbering the rows ``offset+1 .. offset+n`` in ``order``.

    Rows that tie on ``order`` take their numbers in an arbitrary order. The
    numbering is stable for a given input. ``df`` is checkpointed, so select
    only the columns that the result needs before calling. ``partitions``
    fixes the number of ranges; by default adaptive execution chooses it.
    """
    # Without an explicit count, adaptive execution sizes the ranges from the
    # data (it only merges neighbouring ranges, so key order is kept).
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = materialize(
        ranged.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per non-empty partition; the running sum needs their global order.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"),
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    base = offset if isinstance(offset, Column) else F.lit(offset)
    key = (base.cast("long") + F.col("_start") + local + F.lit(1)).cast("long").alias(name)
    return tagged.join(F.broadcast(offsets), "_part").select(key, *[F.col(c) for c in df.columns])
