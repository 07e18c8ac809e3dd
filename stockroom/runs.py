"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The folder holds one Parquet table per name (``sale_feed.parquet``,
``feed_records.parquet``, ``prior_customers.parquet``,
``prior_products.parquet``, ``loyalty_signups.parquet``). Every function
returns a DataFrame; jobs that also store tables write them under
:func:`output_root`.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans import analytics as A
from stockroom.plans import dimensions as D
from stockroom.plans import feed_quality as Q
from stockroom.plans import ingest as I
from stockroom.plans import pipelines as P
from stockroom.plans import purchase_sequences as O
from stockroom.plans import recommendations as C
from stockroom.plans import record_linkage as K
from stockroom.plans import reports as R
from stockroom.plans import snowflake as N
from stockroom.plans import staging as G
from stockroom.plans import star as S
from stockroom.plans import star_growth as W
from stockroom.plans.star import natural_star
from stockroom.schemas import FEED_NAMES
from stockroom.sources.sinks import current_version
from stockroom.sources.table_sets import read_tables
from stockroom.sources.tables import read_feed, read_records, read_table
from stockroom.streaming import feed_ingest as SI
from stockroom.streaming import store_daily as SD


def output_root(spark: SparkSession, folder: str) -> str:
    """Where jobs store their tables: ``stockroom.output.dir``, else the session's warehouse folder.

    On a cluster the driver and all executors must share either folder, as for
    tables that Spark itself keeps in the warehouse. Each input folder gets its
    own subfolder (its name and a short hash of its full path), so jobs over
    different inputs never replace each other's tables.
    """
    base = spark.conf.get("stockroom.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    source = folder.rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:8]
    return f"{base.rstrip('/')}/stockroom/{os.path.basename(source)}-{tag}"


def _star_report(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(natural_star(read_feed(spark, folder)))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


top10_products = _star_report(R.top10_products)
revenue_by_category = _star_report(R.revenue_by_category)
product_ratings = _star_report(R.product_ratings)
top10_customers = _star_report(R.top10_customers)
customers_by_country = _star_report(R.customers_by_country)
avg_check_by_customer = _star_report(R.avg_check_by_customer)
monthly_trends = _star_report(R.monthly_trends)
yearly_trends = _star_report(R.yearly_trends)
yoy_trends_by_month = _star_report(R.yoy_trends_by_month)
avg_order_size_by_month = _star_report(R.avg_order_size_by_month)
top5_stores = _star_report(R.top5_stores)
sales_by_city_country = _star_report(R.sales_by_city_country)
avg_check_by_store = _star_report(R.avg_check_by_store)
top5_suppliers = _star_report(R.top5_suppliers)
avg_price_by_supplier = _star_report(R.avg_price_by_supplier)
sales_by_supplier_country = _star_report(R.sales_by_supplier_country)
highest_rated_products = _star_report(R.highest_rated_products)
lowest_rated_products = _star_report(R.lowest_rated_products)
rating_sales_correlation = _star_report(R.rating_sales_correlation)
top_reviewed_products = _star_report(R.top_reviewed_products)
top_products_per_category = _star_report(R.top_products_per_category)
customer_rfm = _star_report(R.customer_rfm)
first_purchase_cohorts = _star_report(R.first_purchase_cohorts)
cumulative_monthly_revenue = _star_report(R.cumulative_monthly_revenue)
store_weekday_revenue = _star_report(R.store_weekday_revenue)
category_revenue_rollup = _star_report(R.category_revenue_rollup)
seller_performance = _star_report(R.seller_performance)
category_monthly_share = _star_report(R.category_monthly_share)


# Star tables with surrogate keys

def star_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: one row per customer id with its earliest sale's attributes."""
    return S.star_customer(read_feed(spark, folder))


def star_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: one row per seller id with its earliest sale's attributes."""
    return S.star_seller(read_feed(spark, folder))


def star_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with the earliest sale's attributes, price and supplier link."""
    return S.star_product(read_feed(spark, folder))


def star_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension: one row per store name."""
    return S.star_store(read_feed(spark, folder))


def star_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension: one row per supplier name."""
    return S.star_supplier(read_feed(spark, folder))


def star_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per sale date seen, with calendar parts."""
    return S.star_date(read_feed(spark, folder))


def star_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact pointing at the star dimensions by surrogate key."""
    return S.build_star(read_feed(spark, folder))["star_sales"]


# Snowflake model

def snowflake_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct supplier attribute tuples, numbered."""
    return N.snowflake_supplier(read_feed(spark, folder))


def snowflake_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer attribute tuples (pets included), numbered."""
    return N.snowflake_customer(read_feed(spark, folder))


def snowflake_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct seller attribute tuples, numbered."""
    return N.snowflake_seller(read_feed(spark, folder))


def snowflake_store(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store attribute tuples, numbered."""
    return N.snowflake_store(read_feed(spark, folder))


def snowflake_product(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product tuples linked to suppliers matched by name and email."""
    feed = read_feed(spark, folder)
    return N.snowflake_product(feed, N.snowflake_supplier(feed))


def snowflake_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Snowflake fact: sales matched to the dimensions by attribute equality, fan-out kept."""
    return N.build_snowflake(read_feed(spark, folder))["snowflake_sales"]


def snowflake_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the snowflake load loses and multiplies feed rows and revenue."""
    return N.snowflake_fanout_audit(read_feed(spark, folder))


def star_snowflake_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue per year in the star fact against the snowflake fact."""
    return N.star_snowflake_reconcile(read_feed(spark, folder))


# Feed audits

def _prior(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def feed_required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the feed columns the models require."""
    return Q.feed_required_nulls(read_feed(spark, folder))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and exact distinct counts for all 50 feed columns."""
    return Q.feed_column_profile(read_feed(spark, folder))


def feed_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that occur more than once, with their copies."""
    return Q.feed_duplicate_rows(read_feed(spark, folder))


def prior_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated natural keys in the existing customer and product dimensions."""
    return Q.prior_key_duplicates(_prior(spark, folder, "prior_customers"), _prior(spark, folder, "prior_products"))


def feed_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Feed product ids missing from the existing product dimension."""
    return Q.feed_unknown_products(read_feed(spark, folder), _prior(spark, folder, "prior_products"))


def feed_unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Feed customer ids missing from the existing customer dimension."""
    return Q.feed_unknown_customers(read_feed(spark, folder), _prior(spark, folder, "prior_customers"))


def total_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose line totals differ from price times quantity."""
    return Q.total_price_mismatch(read_feed(spark, folder))


def natural_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys whose rows disagree on dimension attributes."""
    return Q.natural_key_conflicts(read_feed(spark, folder))


def product_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How each product's unit price varies across its lines."""
    return Q.product_price_spread(read_feed(spark, folder))


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' email and country versions with validity periods."""
    return Q.customer_attribute_history(read_feed(spark, folder))


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose first name is spelled several ways."""
    return Q.customer_name_variants(read_feed(spark, folder))


def pet_type_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by buyer's pet type and product animal group."""
    return Q.pet_type_category_revenue(read_feed(spark, folder))


def product_supplier_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    """Product revenue split by the supplier named on each line."""
    return Q.product_supplier_revenue_split(read_feed(spark, folder))


def expired_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines of products sold after their expiry date."""
    return Q.expired_product_sales(read_feed(spark, folder))


# Delivered CSV files

def csv_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed rows parsed from the first delivery of each file, stored with the quarantine."""
    return I.load_delivered_files(read_records(spark, folder), f"{output_root(spark, folder)}/ingested")


def csv_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered records that cannot be loaded, with the reason."""
    return I.csv_feed_quarantine(read_records(spark, folder))


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, records whose sale is more than 30 days older than the file's arrival."""
    return I.late_record_report(read_records(spark, folder))


def monthly_revenue_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How each sale month's revenue grew with the months in which its records arrived."""
    return I.monthly_revenue_completeness(read_records(spark, folder))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: deliveries, arrivals, records, bad records and whether repeats match."""
    return I.file_load_audit(read_records(spark, folder))


def append_ingested_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed table with the rows parsed from delivered files appended by column name.

    Only the new rows are written, in a folder of their own; the input table is
    left as it is and read together with them.
    """
    path = f"{output_root(spark, folder)}/appended_feed"
    I.csv_feed_ingest(read_records(spark, folder)).select(*FEED_NAMES).write.mode("overwrite").parquet(path)
    return read_feed(spark, folder).unionByName(spark.read.parquet(path))


# Load jobs; their tables go under output_root(spark, folder)

def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and store the star tables; one row of check counts per table.

    When a check fails nothing is written and the counts are returned.
    """
    target = f"{output_root(spark, folder)}/star"
    return P.load_star(read_feed(spark, folder), target, fail_on_violation=False)


def star_delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored star's fact after adding the sales of files delivered since the last run.

    The first run builds the star from the feed.
    """
    target, records = f"{output_root(spark, folder)}/growing_star", read_records(spark, folder)
    if read_tables(spark, target, ()) is None:
        W.start_star(read_feed(spark, folder), records, target)
    W.add_deliveries(records, target)
    return W.stored_sales(spark, target)


def load_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and store the snowflake tables; one row of check counts per table."""
    target = f"{output_root(spark, folder)}/snowflake"
    return P.load_snowflake(read_feed(spark, folder), target, fail_on_violation=False)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star tables, then compute and replace the twenty report tables from them."""
    root = output_root(spark, folder)
    P.store_star(read_feed(spark, folder), f"{root}/star_unchecked")
    return P.publish_reports(spark, f"{root}/star_unchecked", f"{root}/reports")


def customer_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The existing customer dimension with the feed's new customers added, stored in one step."""
    merged = D.merge_customer_dimension(read_table(spark, folder, "prior_customers"), read_feed(spark, folder))
    path = f"{output_root(spark, folder)}/customer_dimension"
    D.replace_dimension(merged, path)
    return spark.read.parquet(f"{current_version(spark, path)}/dimension")


def customer_history_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's email and country with its dates, stored in one step."""
    history = D.customer_history(read_table(spark, folder, "prior_customers"), read_feed(spark, folder))
    path = f"{output_root(spark, folder)}/customer_history"
    D.replace_dimension(history, path)
    return spark.read.parquet(f"{current_version(spark, path)}/dimension")


def sales_with_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the customer key, email and country that held on its day."""
    feed = read_feed(spark, folder)
    return D.sales_with_history(feed, D.customer_history(read_table(spark, folder, "prior_customers"), feed))


def product_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The existing product dimension with the feed's new products added, stored in one step."""
    merged = D.merge_product_dimension(read_table(spark, folder, "prior_products"), read_feed(spark, folder))
    path = f"{output_root(spark, folder)}/product_dimension"
    D.replace_dimension(merged, path)
    return spark.read.parquet(f"{current_version(spark, path)}/dimension")


def stage_feed_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed in year/month folders; one row per partition with its row count."""
    return G.stage_feed_parquet(read_feed(spark, folder), f"{output_root(spark, folder)}/staged_feed")


# Streams over the landing table; state and checkpoints live under output_root

def _landed(spark: SparkSession, folder: str) -> str:
    """The landing folder of the streams, after adding the files delivered since the last run."""
    landing = f"{output_root(spark, folder)}/landing"
    SI.land_deliveries(read_records(spark, folder), landing)
    return landing


def _stream_root(spark: SparkSession, folder: str, name: str) -> str:
    return f"{output_root(spark, folder)}/streams/{name}"


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivered records into the typed feed, first deliveries only; returns the loaded rows."""
    root = _stream_root(spark, folder, "feed_stream_ingest")
    sink = SI.DeliverySink(f"{root}/tables")
    query = SI.start_ingest(SI.read_landing(spark, _landed(spark, folder)), sink, f"{root}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sink.feed(spark)


def incremental_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered files into the typed feed in order of arrival, each file once; a stopped run goes on where it was."""
    return I.load_files_in_turn(read_records(spark, folder), f"{output_root(spark, folder)}/incremental_feed")


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, units and records kept up to date as delivered files stream in."""
    root = _stream_root(spark, folder, "streaming_monthly_revenue")
    sink = SI.DeliverySink(f"{root}/tables", {"monthly": SI.monthly_totals})
    query = SI.start_ingest(SI.read_landing(spark, _landed(spark, folder)), sink, f"{root}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return SI.monthly_revenue(spark, sink)


def streaming_store_daily_revenue_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store daily revenue, each day emitted once a 14-day lateness watermark passes it."""
    root = _stream_root(spark, folder, "store_daily_revenue")
    records = SI.read_landing(spark, _landed(spark, folder))
    SD.start_store_daily(records, f"{root}/daily", f"{root}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/daily")


# Estimates, clusters and forecasts

def approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per customer country (HyperLogLog++, 1% standard error)."""
    return A.approx_customers_by_country(read_feed(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per calendar month."""
    return A.approx_monthly_active_customers(read_feed(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least one percent of all units sold."""
    return A.approx_top_products(read_feed(spark, folder))


def approx_median_check_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Median line revenue per store within a small rank error."""
    return A.approx_median_check_by_store(read_feed(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped into probable persons through shared email addresses."""
    return A.customer_identity_clusters(read_feed(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means marketing segments of customers by recency, frequency and spend."""
    return A.customer_segments(natural_star(read_feed(spark, folder)))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer that they haven't bought yet, learned from all purchases."""
    return C.recommend(C.purchases(read_feed(spark, folder)))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of product categories that at least a tenth of the customers follow over time."""
    return O.frequent_sequences(O.category_purchases(read_feed(spark, folder)))


def customer_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Every loyalty card with the customer it most probably belongs to."""
    return K.link_cards(read_table(spark, folder, "loyalty_signups"), read_feed(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's monthly revenue per product category from the monthly history."""
    return A.monthly_revenue_forecast(natural_star(read_feed(spark, folder)))


# Further audits and reports

store_monthly_revenue = _star_report(R.store_monthly_revenue)


def prior_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Existing customers whose latest feed email or country differs from the dimension."""
    return Q.prior_customer_changes(read_table(spark, folder, "prior_customers"), read_feed(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's unit price as validity periods."""
    return Q.product_price_history(read_feed(spark, folder))


def store_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Store names that differ only in case or surrounding white space."""
    return Q.store_name_variants(read_feed(spark, folder))
