"""Continuous and incremental ingestion of delivered CSV records.

The landing area is a folder of Parquet files of records (``file_name``,
``record_no``, ``arrived_at``, ``record``), read with Structured Streaming in
arrival order. Each micro-batch goes through :class:`DeliverySink`:

1. the ledger of files already taken (file name and the arrival time of
   the delivery that counts) is read as it stood before this batch;
2. of each file, only the earliest delivery is kept: a file already in the
   ledger keeps only further records of that same delivery;
3. the kept records are parsed; good rows go to the typed feed, bad ones to
   the quarantine, and optional per-batch aggregates to their own tables;
4. the ledger rows for newly taken files are written last.

Every output is written to a ``batch_id=<n>`` folder that the batch
replaces, and Structured Streaming replays a batch with exactly the same
input after a failure, so a stop at any point followed by a restart from the
checkpoint leaves every record loaded exactly once. Late sale dates are
never dropped: lateness plays no part in what is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.concurrent import run_all
from stockroom.plans.ingest import INGEST_COLUMNS, QUARANTINE_COLUMNS
from stockroom.schemas import RECORDS_SCHEMA
from stockroom.sources.csv_records import first_deliveries, parse_records
from stockroom.sources.sinks import read_if_exists

BatchAggregate = Callable[[DataFrame], DataFrame]


def read_landing(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of records, oldest files first."""
    reader = spark.readStream.schema(RECORDS_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*RECORDS_SCHEMA.names)


def land_deliveries(records: DataFrame, landing: str) -> None:
    """Add the first delivery of every file that ``landing`` lacks, each as a Parquet file of its own.

    A stream never reads a file twice, so deliveries added to one growing table
    would pass it by. Repeated deliveries of a file are left out.
    """
    new = first_deliveries(records)
    known = read_if_exists(records.sparkSession, landing)
    if known is not None:
        new = new.join(known.select("file_name").distinct(), "file_name", "left_anti")
    named = new.select(*RECORDS_SCHEMA.names, F.sha2("file_name", 256).alias("delivery"))
    named.repartition("delivery").write.mode("append").partitionBy("delivery").parquet(landing)


def _read_batches(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    df = read_if_exists(spark, path)
    return None if df is None else df.where(F.col("batch_id") < before)


class DeliverySink:
    """``foreachBatch`` handler for parsed records that loads each file's first delivery once."""

    def __init__(self, target: str, aggregates: dict[str, BatchAggregate] | None = None):
        self.target = target.rstrip("/")
        self.aggregates = aggregates or {}

    def path(self, name: str) -> str:
        """The folder of one of the sink's tables."""
        return f"{self.target}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def kept_records(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """(records of first deliveries, ledger rows for files first seen in this batch)."""
        spark = batch.sparkSession
        in_batch = batch.groupBy("file_name").agg(F.min("arrived_at").alias("_batch_first"))
        ledger = _read_batches(spark, self.path("ledger"), batch_id)
        if ledger is None:
            firsts = in_batch.select("file_name", F.col("_batch_first").alias("_first"), F.lit(True).alias("_new"))
        else:
            # Adaptive execution broadcasts the few names of a batch once it knows their size.
            known = ledger.select("file_name", F.col("arrived_at").alias("_known"))
            firsts = in_batch.join(known, "file_name", "left").select(
                "file_name",
                F.coalesce("_known", "_batch_first").alias("_first"),
                F.col("_known").isNull().alias("_new"),
            )
        kept = batch.join(firsts.select("file_name", F.col("_first").alias("arrived_at")), ["file_name", "arrived_at"], "left_semi")
        new_files = firsts.where("_new").select("file_name", F.col("_first").alias("arrived_at"))
        return kept, new_files

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Kept once, so that the landed files are read and parsed a single time.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        kept, new_files = self.kept_records(batch, batch_id)
        parsed = kept.where(F.col("record_no") > 0)
        try:
            good = parsed.where(F.col("_reason").isNull()).select(*INGEST_COLUMNS)
            bad = parsed.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").select(*QUARANTINE_COLUMNS)
            self._write(good, "feed", batch_id)
            rest = {"quarantine": bad} | {name: aggregate(good) for name, aggregate in self.aggregates.items()}
            run_all([lambda n=n, df=df: self._write(df, n, batch_id) for n, df in rest.items()])
            self._write(new_files, "ledger", batch_id)
        finally:
            batch.unpersist()

    def feed(self, spark: SparkSession) -> DataFrame:
        """Every row loaded so far, with file_name, record_no and the 50 typed feed columns."""
        return spark.read.parquet(self.path("feed")).select(*INGEST_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Every record set aside so far, with its reason."""
        return spark.read.parquet(self.path("quarantine")).select(*QUARANTINE_COLUMNS)

    def loaded_files(self, spark: SparkSession) -> DataFrame:
        """The ledger: each taken file with the arrival time of the delivery that counts."""
        return spark.read.parquet(self.path("ledger")).select("file_name", "arrived_at")


def start_ingest(records: DataFrame, sink: DeliverySink, checkpoint: str,
                 available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Start the ingest stream; ``available_now`` loads what has landed and then stops."""
    # Parsing is part of the stream's plan, which is built once and not for every batch.
    writer = parse_records(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def monthly_totals(good: DataFrame) -> DataFrame:
    """A batch's revenue, units and record count per (year, month) of sale."""
    dated = good.where(F.col("sale_date").isNotNull())
    return dated.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("quantity"),
        F.count(F.lit(1)).alias("records"),
    )


def monthly_revenue(spark: SparkSession, sink: DeliverySink, name: str = "monthly") -> DataFrame:
    """Monthly revenue, units and records over all batches loaded so far.

    Each batch stored only its own totals; adding them up per month is a
    small aggregate over months times batches.
    """
    deltas = spark.read.parquet(sink.path(name))
    return deltas.groupBy("year", "month").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("records").cast("long").alias("records"),
    )
