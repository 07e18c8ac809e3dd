"""Writers: replace tables, one or a set in one step, and append by column name."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom.operators.concurrent import run_all


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other error is raised.

    With a ``schema``, a folder without any file, as a stopped write leaves it, is a table without rows.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_tables(tables: dict[str, DataFrame], target: str) -> None:
    """Store a set of tables so that readers see either all old or all new ones.

    Every table goes to a folder of this version. One small file that names the
    version is added last, and :func:`current_version` follows it. Earlier
    versions stay, for readers that still use them.
    """
    spark = next(iter(tables.values())).sparkSession
    root, version = target.rstrip("/"), uuid.uuid4().hex
    run_all([lambda n=n, df=df: df.write.parquet(f"{root}/versions/{version}/{n}") for n, df in tables.items()])
    known = read_if_exists(spark, f"{root}/current")
    number = (known.agg(F.max("number")).first()[0] if known else 0) + 1
    spark.createDataFrame([(number, version)], "number long, version string").coalesce(1).write.mode("append").parquet(f"{root}/current")


def current_version(spark: SparkSession, target: str) -> str:
    """The folder of the newest complete set of tables that :func:`replace_tables` stored under ``target``."""
    root = target.rstrip("/")
    version = spark.read.parquet(f"{root}/current").agg(F.max_by("version", "number")).first()[0]
    return f"{root}/versions/{version}"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    ``options`` pass through to the writer (for example a JDBC
    ``createTableOptions`` suffix); Parquet needs none.
    """
    writer = df.write.mode("overwrite").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   create_table_options: str | None = None) -> None:
    """Replace a database table, passing a DDL suffix such as a table engine through."""
    writer = df.write.mode("overwrite")
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=properties or {})


def append_table(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append rows to an existing Parquet table, binding columns by name.

    The frame is projected onto the existing table's column order first, so
    a frame whose columns come in another order still lands in the right
    columns; existing files are never rewritten.
    """
    spark = df.sparkSession
    if columns is None:
        known = read_if_exists(spark, path)
        columns = df.columns if known is None else known.columns
    df.select([F.col(c) for c in columns]).write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header that the feed CSV loader reads back unchanged.

    Text is written exactly (Spark's writer trims white space unless told
    not to), NULL as an unquoted empty field, the empty string as ``""``,
    quotes doubled and dates as ``yyyy-MM-dd``.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
