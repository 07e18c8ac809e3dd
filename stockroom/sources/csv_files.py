"""Loading delivered CSV files from storage into the typed feed.

The files carry a header and the 50 feed columns in the feed's order; they
are bound by position, several files load as one table (repeats kept), and
quoted fields may span lines, so each file is read by one task (convert to
Parquet once, see ``plans.staging``). Field conversion and the reasons for
bad records are those of the record parser: an unquoted empty field is NULL,
a quoted empty field is the empty string, dates are ``yyyy-MM-dd`` or
``M/d/yyyy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.schemas import FEED_COLUMNS, FEED_NAMES
from stockroom.sources.csv_records import CSV_OPTIONS, convert

_CORRUPT = "_corrupt_record"

_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name, _ in FEED_COLUMNS]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)


class BadFileRecordsError(RuntimeError):
    """A strict load met records that do not parse; ``bad`` lists them with file and reason."""

    def __init__(self, count: int, bad: DataFrame):
        super().__init__(f"{count} records in the delivered files do not parse; the load is rejected")
        self.bad = bad


def read_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Typed feed columns plus ``file_name``, ``record`` (for bad rows) and ``_reason``."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    raw = (
        spark.read.schema(_TEXT_SCHEMA)
        .options(**options)
        .option("header", "true")
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(paths)
    )
    typed = raw.select(
        F.input_file_name().alias("file_name"), F.col(_CORRUPT).alias("record"),
        *[convert(F.col(name), dtype).cast(dtype).alias(name) for name, dtype in FEED_COLUMNS],
        *[F.col(name).alias(f"_raw_{name}") for name, dtype in FEED_COLUMNS if not isinstance(dtype, T.StringType)],
    )
    failures = []
    for name, dtype in FEED_COLUMNS:
        if isinstance(dtype, T.StringType):
            continue
        raw_text = F.col(f"_raw_{name}")
        failed = raw_text.isNotNull() & (raw_text != F.lit("")) & F.col(name).isNull()
        failures.append(F.when(failed, F.lit("bad_date" if isinstance(dtype, T.DateType) else "bad_number")))
    reason = F.when(F.col("record").isNotNull(), F.lit("field_count")).otherwise(F.coalesce(*failures))
    # Keeps filters on the reason above the conversions (see csv_records.parse_records).
    reason = F.when(F.spark_partition_id() >= 0, reason)
    return typed.select("file_name", "record", *FEED_NAMES, reason.alias("_reason"))


def unclosed_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``file_name, record, reason`` of files with an odd number of quotes, whose last quoted field never ends.

    Spark closes such a field at the end of the file and reports nothing if it
    is the last of its record.
    """
    quotes = F.length(F.regexp_replace("value", '[^"]+', ""))
    files = spark.read.text(paths).groupBy(F.input_file_name().alias("file_name")).agg(F.sum(quotes).alias("quotes"))
    return files.where(F.col("quotes") % 2 == 1).select("file_name", F.lit(None).cast("string").alias("record"), F.lit("unclosed_quote").alias("reason"))


def load_feed_csv(spark: SparkSession, paths: list[str] | str, strict: bool = True) -> DataFrame:
    """The typed 50-column feed from CSV files.

    With ``strict`` (as a database bulk load) any bad record fails the load
    and the error lists the bad records, and files that end inside a quoted
    field; otherwise bad records are left out.
    """
    parsed = read_csv_files(spark, paths)
    if strict:
        bad = parsed.where(F.col("_reason").isNotNull()).select("file_name", "record", F.col("_reason").alias("reason"))
        bad = bad.unionByName(unclosed_files(spark, paths))
        count = bad.count()
        if count:
            raise BadFileRecordsError(count, bad)
    return parsed.where(F.col("_reason").isNull()).select(*FEED_NAMES)
