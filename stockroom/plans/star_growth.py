"""A stored star that takes in delivered files: known members and facts stay, new ones are added.

One load adds rows to the six dimensions, the fact, the list of loaded files and
the records set aside, all in one step. So a load that was stopped at any point
and started again neither loses nor repeats a sale, and each file counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import calendar_parts
from stockroom.operators.concurrent import run_all
from stockroom.operators.keys import asc_nulls_first, materialize, surrogate_key
from stockroom.plans.dimensions import new_members
from stockroom.plans.ingest import bad_records, good_records, parsed_first_deliveries
from stockroom.plans.star import STAR_TABLES, build_star, link_supplier, star_sales
from stockroom.schemas import STAR_CUSTOMER, STAR_DATE_COLUMNS, STAR_PRODUCT, STAR_SELLER, STAR_STORE, STAR_SUPPLIER
from stockroom.sources.csv_records import first_deliveries
from stockroom.sources.table_sets import append_tables, read_tables

STORED = (*STAR_TABLES, "loaded_files", "quarantine")


def _no_files(records: DataFrame) -> dict[str, DataFrame]:
    none = records.limit(0)
    return {"loaded_files": none.select("file_name", "arrived_at"),
            "quarantine": none.select("file_name", "record_no", "arrived_at", "record", F.lit(None).cast("string").alias("reason"))}


def start_star(feed: DataFrame, records: DataFrame, target: str) -> None:
    """Store the star of a feed under ``target``, with no file loaded yet."""
    append_tables(build_star(feed, read_once=False) | _no_files(records), target)


def _new_dates(known: DataFrame, sales: DataFrame) -> DataFrame:
    dates = sales.select("sale_date").where(F.col("sale_date").isNotNull()).distinct().join(known, "sale_date", "left_anti")
    keyed = surrogate_key(dates, "date_sk", asc_nulls_first(["sale_date"]), offset=_largest(known, "date_sk"))
    parts = calendar_parts(F.col("sale_date"))
    return keyed.select("date_sk", "sale_date", *(parts[c].alias(c) for c in STAR_DATE_COLUMNS[2:]))


def _largest(table: DataFrame, key: str) -> int:
    return int(table.agg(F.max(key)).first()[0] or 0)


def add_deliveries(records: DataFrame, target: str) -> int:
    """Add the sales of files that the star under ``target`` hasn't loaded; returns the number of these files.

    A natural key that its dimension lacks is added once, with the attributes of
    its earliest new sale and the next surrogate key. Known members keep theirs,
    even if a new sale is older. Sales lacking a key are left out of the fact,
    repeated ones stay. Bad records are stored with their reason.
    """
    spark = records.sparkSession
    star = read_tables(spark, target, STORED)
    new = first_deliveries(records).join(star["loaded_files"].select("file_name"), "file_name", "left_anti")
    files = materialize(new.select("file_name", "arrived_at").distinct())
    count = files.count()
    if not count:
        return 0
    # Parsed once: six dimensions, the fact and the quarantine read it.
    parsed = materialize(parsed_first_deliveries(new))
    sales = good_records(parsed)

    no_id = {"store_id": F.lit(None).cast("long")}
    jobs = {
        "star_supplier": lambda: new_members(star["star_supplier"], sales, STAR_SUPPLIER),
        "star_customer": lambda: new_members(star["star_customer"], sales, STAR_CUSTOMER),
        "star_seller": lambda: new_members(star["star_seller"], sales, STAR_SELLER),
        "star_store": lambda: new_members(star["star_store"], sales, STAR_STORE, no_id),
        "star_product": lambda: new_members(star["star_product"].withColumn("supplier_name", F.lit(None).cast("string")), sales, STAR_PRODUCT, {"supplier_id": F.lit(None).cast("long")}),
        "star_date": lambda: _new_dates(star["star_date"], sales),
    }
    added = dict(zip(jobs, run_all(list(jobs.values()))))
    whole = lambda name: star[name].unionByName(added[name])
    added["star_product"] = link_supplier(added["star_product"].drop("supplier_id"), whole("star_supplier"))
    added["star_sales"] = star_sales(
        sales, whole("star_date"), whole("star_customer"), whole("star_seller"), whole("star_product"), whole("star_store"),
        offset=_largest(star["star_sales"], "sale_sk"))
    append_tables({name: added[name] for name in STAR_TABLES} | {"loaded_files": files, "quarantine": bad_records(parsed)}, target)
    return count


def stored_sales(spark: SparkSession, target: str) -> DataFrame:
    """The whole fact table as it stands."""
    return read_tables(spark, target, ("star_sales",))["star_sales"]
