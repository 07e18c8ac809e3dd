"""Batch ingestion of delivered CSV files and the audits of those deliveries.

Only each file's earliest delivery counts; repeated deliveries are reported
by :func:`file_load_audit` but never loaded. Bad records are set aside with
their reason instead of failing the load, unless a strict load is asked for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom.functions.columns import ratio
from stockroom.operators.keys import asc_nulls_first, surrogate_key
from stockroom.schemas import FEED_NAMES, FEED_SCHEMA, RECORDS_SCHEMA
from stockroom.sources.csv_records import data_records, first_deliveries, parse_records
from stockroom.sources.sinks import append_table, read_if_exists

INGEST_COLUMNS = ("file_name", "record_no", *FEED_NAMES)
QUARANTINE_COLUMNS = ("file_name", "record_no", "arrived_at", "record", "reason")

# The tables that load_files_in_turn keeps.
_LOG_SCHEMA = "number int, file_name string, arrived_at timestamp, run string"
_STORED_SCHEMA = StructType([*RECORDS_SCHEMA, *FEED_SCHEMA]).add("reason", "string").add("run", "string").add("good", "boolean").add("number", "integer")


class BadRecordsError(RuntimeError):
    """A strict load met records that do not parse; ``quarantine`` lists them."""

    def __init__(self, count: int, quarantine: DataFrame):
        super().__init__(f"{count} delivered records do not parse; the load is rejected")
        self.quarantine = quarantine


def parsed_first_deliveries(records: DataFrame) -> DataFrame:
    """Parsed data records of each file's first delivery, with ``_reason`` for bad ones."""
    return parse_records(data_records(records))


def good_records(parsed: DataFrame) -> DataFrame:
    """Rows that parsed: file_name, record_no and the 50 typed feed columns."""
    return parsed.where(F.col("_reason").isNull()).select(*INGEST_COLUMNS)


def bad_records(parsed: DataFrame) -> DataFrame:
    """Rows that did not parse, with the record text and the reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "record_no", "arrived_at", "record", F.col("_reason").alias("reason"))


def csv_feed_ingest(records: DataFrame, strict: bool = False) -> DataFrame:
    """Typed feed rows (with file_name and record_no) from the good records of first deliveries.

    With ``strict`` the load fails, as a database bulk load would, when any
    record is bad; the error carries the quarantine.
    """
    parsed = parsed_first_deliveries(records)
    if strict:
        bad = bad_records(parsed)
        count = bad.count()
        if count:
            raise BadRecordsError(count, bad)
    return good_records(parsed)


def csv_feed_quarantine(records: DataFrame) -> DataFrame:
    """Records of first deliveries that cannot be loaded, with the reason."""
    return bad_records(parsed_first_deliveries(records))


def late_record_report(records: DataFrame, max_days: int = 30) -> DataFrame:
    """Per delivered file: good records, records dated more than ``max_days`` before arrival, max lateness.

    Lateness counts days from the sale date to the UTC calendar date of the
    file's arrival; a record without a sale date is never late.
    """
    good = parsed_first_deliveries(records).where(F.col("_reason").isNull())
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("arrived_at")) / 86400).cast("int"))
    lateness = F.datediff(arrival_day, F.col("sale_date"))
    per = good.select("file_name", "arrived_at", lateness.alias("_late")).groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("good_records"),
        F.count_if(F.col("_late") > max_days).cast("long").alias("late_records"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )
    return per.select("file_name", "arrived_at", "good_records", "late_records", "max_lateness_days")


def monthly_revenue_completeness(records: DataFrame) -> DataFrame:
    """Per sale month and month of arrival (UTC): good records, their revenue, and the running total with its share.

    Shows how much of a month's revenue was known when. Records without a sale
    date belong to no month. The window runs on the monthly sums, not on records.
    """
    good = parsed_first_deliveries(records).where(F.col("_reason").isNull() & F.col("sale_date").isNotNull())
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("arrived_at")) / 86400).cast("int"))
    months = good.groupBy(
        F.trunc("sale_date", "month").alias("sale_month"), F.trunc(arrival_day, "month").alias("arrival_month"),
    ).agg(F.count(F.lit(1)).alias("records"), F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"))
    month = Window.partitionBy("sale_month")
    to_date = F.sum("revenue").over(month.orderBy("arrival_month")).cast("decimal(20,2)")
    total = F.sum("revenue").over(month)
    return months.select("sale_month", "arrival_month", "records", "revenue",
                         to_date.alias("revenue_to_date"), ratio(to_date, total).alias("share_to_date"))


def file_load_audit(records: DataFrame) -> DataFrame:
    """Per file: deliveries, first and last arrival, records, bad records, and whether repeats match.

    Repeat deliveries are compared with the first exactly, as sets of
    (record_no, record) pairs: a repeat matches when it has as many records
    as the first and every one of them is found in the first.
    """
    per_delivery = records.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min_by("_n", "arrived_at").alias("_first_n"),
    )
    first = first_deliveries(records).select("file_name", "record_no", "record")
    later = records.join(per_file.select("file_name", F.col("first_arrived_at").alias("_f")), "file_name").where(
        F.col("arrived_at") != F.col("_f"))
    matched = later.join(first.withColumn("_hit", F.lit(1)), ["file_name", "record_no", "record"], "left")
    repeats = matched.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_hit").alias("_hits"))
    differs = repeats.join(per_file.select("file_name", "_first_n"), "file_name").where(
        (F.col("_n") != F.col("_first_n")) | (F.col("_hits") != F.col("_first_n"))
    ).select("file_name").distinct().withColumn("_differs", F.lit(True))
    counts = parsed_first_deliveries(records).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("_reason").alias("bad_records"))
    out = per_file.join(counts, "file_name", "left").join(differs, "file_name", "left")
    return out.select(
        "file_name", "deliveries", "first_arrived_at", "last_arrived_at",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("bad_records"), F.lit(0)).cast("long").alias("bad_records"),
        F.col("_differs").isNull().alias("same_content"),
    )


def append_ingested_feed(feed: DataFrame, records: DataFrame) -> DataFrame:
    """The existing feed plus the parsed rows of delivered files, bound by column name; repeats kept."""
    ingested = csv_feed_ingest(records).select(*FEED_NAMES)
    return feed.select(*FEED_NAMES).unionByName(ingested)


def load_delivered_files(records: DataFrame, target: str, strict: bool = False) -> DataFrame:
    """Parse the first delivery of each file and store the typed rows and the quarantine under ``target``.

    Writes ``target/feed`` (file_name, record_no and the 50 feed columns) and
    ``target/quarantine``, replacing earlier output; with ``strict`` nothing
    is written when any record is bad. Returns the stored feed rows.
    """
    parsed = parsed_first_deliveries(records)
    bad = bad_records(parsed)
    if strict:
        count = bad.count()
        if count:
            raise BadRecordsError(count, bad)
    root = target.rstrip("/")
    good_records(parsed).write.mode("overwrite").parquet(f"{root}/feed")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return records.sparkSession.read.parquet(f"{root}/feed").select(*INGEST_COLUMNS)


def append_to_feed_table(feed_path: str, records: DataFrame) -> DataFrame:
    """Append the parsed rows of delivered files to the feed table at ``feed_path``, by column name.

    Existing files are left untouched; repeated rows are kept. Returns the
    whole table after the append.
    """
    spark = records.sparkSession
    append_table(csv_feed_ingest(records).select(*FEED_NAMES), feed_path)
    return spark.read.parquet(feed_path).select(*FEED_NAMES)


def load_files_in_turn(records: DataFrame, target: str) -> DataFrame:
    """Load delivered files that ``target`` lacks, in order of arrival; returns the whole typed feed.

    All new files are parsed in one job, into a folder for each. Then one line in
    the log makes each file part of the feed, one after another. So a load may be
    stopped at any point: files with a line are loaded, the others are loaded by
    the next run, and none twice.
    """
    spark, root, run = records.sparkSession, target.rstrip("/"), uuid.uuid4().hex
    log = read_if_exists(spark, f"{root}/log", _LOG_SCHEMA)
    new = first_deliveries(records)
    if log is not None:
        new = new.join(log.select("file_name"), "file_name", "left_anti")
    last = 0 if log is None else log.agg(F.max("number")).first()[0] or 0
    files = surrogate_key(new.select("file_name", "arrived_at").distinct(), "number", asc_nulls_first(["arrived_at", "file_name"]), offset=last)
    if not files.isEmpty():
        parsed = parse_records(new.where(F.col("record_no") > 0)).join(files.select("file_name", "number"), "file_name").withColumnRenamed("_reason", "reason")
        # Good and bad records have folders of their own, so that either kind is read alone.
        text = F.when(F.col("reason").isNotNull(), F.col("record")).alias("record")
        stored = parsed.select(*INGEST_COLUMNS, "arrived_at", text, "reason", F.col("reason").isNull().alias("good"), "number")
        stored.write.partitionBy("good", "number").parquet(f"{root}/records/run={run}")
        for file in files.orderBy("number").toLocalIterator():
            line = spark.range(1).select(*(F.lit(v).alias(c) for c, v in (("number", file.number), ("file_name", file.file_name), ("arrived_at", file.arrived_at), ("run", run))))
            line.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return loaded_records(spark, root).select(*INGEST_COLUMNS)


def loaded_records(spark: SparkSession, target: str, good: bool = True) -> DataFrame:
    """The good or the bad records of all files in the log of :func:`load_files_in_turn`."""
    columns = INGEST_COLUMNS if good else QUARANTINE_COLUMNS
    log = read_if_exists(spark, f"{target}/log", _LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], _STORED_SCHEMA).select(*columns)
    # A line that a stopped run had all but added can turn up with the next run's lines: one line counts for each file.
    lines = log.groupBy("file_name").agg(F.min(F.struct("arrived_at", "number", "run")).alias("line")).select("line.run", "line.number")
    stored = spark.read.schema(_STORED_SCHEMA).parquet(f"{target}/records").where(F.col("good") == good)
    return stored.join(lines, ["run", "number"], "left_semi").select(*columns)
