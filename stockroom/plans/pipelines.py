"""The load jobs: feed to star, feed to snowflake, and star to published reports.

Each job builds all of its tables, checks their constraints with small
aggregates, and writes only when every check passes; a failing check
raises :class:`ConstraintViolation` carrying the counts, and nothing is
written. Tables are replaced, never appended to, so running a job again on
the same input leaves the same tables. The tables of a model are replaced in
one step: a job stopped half-way leaves the complete old set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.checks import count_orphans, duplicate_keys
from stockroom.operators.concurrent import run_all
from stockroom.plans import reports as R
from stockroom.plans.snowflake import SNOWFLAKE_TABLES, build_snowflake
from stockroom.plans.star import STAR_TABLES, build_star, read_star
from stockroom.schemas import (
    SNOW_CUSTOMER,
    SNOW_PRODUCT,
    SNOW_SELLER,
    SNOW_STORE,
    SNOW_SUPPLIER,
    STAR_CUSTOMER,
    STAR_PRODUCT,
    STAR_SELLER,
    STAR_STORE,
    STAR_SUPPLIER,
)
from stockroom.sources.sinks import overwrite_table, replace_tables

STAR_SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_violations", T.LongType()),
    T.StructField("unique_violations", T.LongType()),
    T.StructField("orphan_violations", T.LongType()),
])

SNOWFLAKE_SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_violations", T.LongType()),
    T.StructField("orphan_violations", T.LongType()),
])

REPORT_SUMMARY = T.StructType([
    T.StructField("report_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class ConstraintViolation(RuntimeError):
    """A load found NULL, duplicate or orphan keys; ``summary`` holds the counts per table."""

    def __init__(self, summary: DataFrame):
        super().__init__("constraint checks failed; no table was written")
        self.summary = summary


def _sum_of(frames: list[DataFrame]) -> int:
    """Add up one-row, one-column count frames in a single job."""
    if not frames:
        return 0
    union = frames[0].toDF("v")
    for f in frames[1:]:
        union = union.unionByName(f.toDF("v"))
    return int(union.agg(F.sum("v")).first()[0] or 0)


def _rows_and_nulls(df: DataFrame, required) -> tuple[int, int]:
    """The row count and the rows with a NULL in any required column, in one aggregate."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    row = df.agg(F.count(F.lit(1)), F.count_if(any_null)).first()
    return int(row[0]), int(row[1] or 0)


def star_checks(tables: dict[str, DataFrame]) -> list[tuple]:
    """(table, rows, NULL, unique and orphan violations) for the seven star tables."""
    sales = tables["star_sales"]
    parents = {
        "date_sk": ("star_date", "date_sk"),
        "customer_sk": ("star_customer", "customer_sk"),
        "seller_sk": ("star_seller", "seller_sk"),
        "product_sk": ("star_product", "product_sk"),
        "store_sk": ("star_store", "store_sk"),
    }
    rules = {
        "star_customer": (STAR_CUSTOMER.required, [STAR_CUSTOMER.key], []),
        "star_seller": (STAR_SELLER.required, [STAR_SELLER.key], []),
        "star_product": (STAR_PRODUCT.required, [STAR_PRODUCT.key],
                         [count_orphans(tables["star_product"], "supplier_id", tables["star_supplier"], "supplier_sk")]),
        "star_store": (STAR_STORE.required, [STAR_STORE.key], []),
        "star_supplier": (STAR_SUPPLIER.required, [STAR_SUPPLIER.key], []),
        "star_date": ((), ["sale_date"], []),
        "star_sales": (("date_sk",), [],
                       [count_orphans(sales, fk, tables[t], pk) for fk, (t, pk) in parents.items()]),
    }
    def check(name):
        required, keys, orphans = rules[name]
        df = tables[name]
        rows, nulls = _rows_and_nulls(df, required)
        dupes = duplicate_keys(df, keys).count() if keys else 0
        return (name, rows, nulls, dupes, _sum_of(orphans))

    return run_all([lambda n=n: check(n) for n in STAR_TABLES])


def snowflake_checks(tables: dict[str, DataFrame]) -> list[tuple]:
    """(table, rows, NULL and orphan violations) for the six snowflake tables."""
    sales = tables["snowflake_sales"]
    required = {
        "snowflake_supplier": SNOW_SUPPLIER.required,
        "snowflake_customer": SNOW_CUSTOMER.required,
        "snowflake_seller": SNOW_SELLER.required,
        "snowflake_store": SNOW_STORE.required,
        "snowflake_product": SNOW_PRODUCT.required,
        "snowflake_sales": ("sale_date",),
    }
    orphans = {
        "snowflake_product": [count_orphans(tables["snowflake_product"], "supplier_id",
                                            tables["snowflake_supplier"], "supplier_id")],
        "snowflake_sales": [
            count_orphans(sales, "customer_id", tables["snowflake_customer"], "customer_id"),
            count_orphans(sales, "seller_id", tables["snowflake_seller"], "seller_id"),
            count_orphans(sales, "product_id", tables["snowflake_product"], "product_id"),
            count_orphans(sales, "store_id", tables["snowflake_store"], "store_id"),
        ],
    }
    def check(name):
        rows, nulls = _rows_and_nulls(tables[name], required[name])
        return (name, rows, nulls, _sum_of(orphans.get(name, [])))

    return run_all([lambda n=n: check(n) for n in SNOWFLAKE_TABLES])


def load_star(feed: DataFrame, target: str, fail_on_violation: bool = True, read_once: bool = True) -> DataFrame:
    """Build, check and store the seven star tables under ``target``; returns the check counts.

    Nothing is written when any count is non-zero. Then the job raises,
    unless ``fail_on_violation`` is false, in which case it only returns
    the counts. ``read_once`` is passed to :func:`build_star`.
    """
    spark = feed.sparkSession
    tables = build_star(feed, read_once)
    summary = spark.createDataFrame(star_checks(tables), STAR_SUMMARY)
    clean = all(r[2] == 0 and r[3] == 0 and r[4] == 0 for r in summary.collect())
    if clean:
        replace_tables(tables, target)
    elif fail_on_violation:
        raise ConstraintViolation(summary)
    return summary


def load_snowflake(feed: DataFrame, target: str, fail_on_violation: bool = True) -> DataFrame:
    """Build, check and store the six snowflake tables under ``target``; returns the check counts."""
    spark = feed.sparkSession
    tables = build_snowflake(feed)
    summary = spark.createDataFrame(snowflake_checks(tables), SNOWFLAKE_SUMMARY)
    clean = all(r[2] == 0 and r[3] == 0 for r in summary.collect())
    if clean:
        replace_tables(tables, target)
    elif fail_on_violation:
        raise ConstraintViolation(summary)
    return summary


def store_star(feed: DataFrame, target: str, read_once: bool = True) -> None:
    """Build and store the star tables without the constraint gate (reports read them regardless)."""
    replace_tables(build_star(feed, read_once), target)


def publish_reports(spark: SparkSession, star_folder: str, target: str) -> DataFrame:
    """Compute the twenty reports from the stored star under ``star_folder`` and replace each report table.

    The fact's totals per product, customer, store and date are computed
    once and kept while publishing, so the fact is read four times rather
    than once per report. Every report is its own write, submitted as
    concurrent jobs, and its row count is read back from what was written.
    """
    star = read_star(spark, star_folder)
    star.keep_totals()

    def publish(name):
        path = f"{target.rstrip('/')}/{name}"
        overwrite_table(R.REPORTS[name](star), path)
        return (name, spark.read.parquet(path).count())

    try:
        rows = run_all([lambda n=n: publish(n) for n in R.REPORTS])
    finally:
        star.release_totals()
    return spark.createDataFrame(rows, REPORT_SUMMARY)
