"""Data-quality audits of the sales feed and of the dimensions already in the warehouse.

Every audit is one or two aggregations. Where a key can be hot (a product on
a tenth of the rows, a customer with thousands of lines) the rows are first
reduced per key inside each map task (partial aggregation or ``distinct``)
before anything is shuffled or windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import strip_lower
from stockroom.operators.checks import duplicate_keys
from stockroom.operators.joins import lookup_join
from stockroom.operators.keys import materialize
from stockroom.schemas import (
    FEED_NAMES,
    STAR_CUSTOMER,
    STAR_PRODUCT,
    STAR_SELLER,
    STAR_STORE,
    STAR_SUPPLIER,
)

# Feed columns that the warehouse models require to be filled.
REQUIRED_FEED_COLUMNS = ("customer_first_name", "customer_last_name", "seller_first_name",
                         "seller_last_name", "product_name", "store_name", "supplier_name", "sale_date")


def _unpivot_counts(row: DataFrame, names, value: str) -> DataFrame:
    """Turn a one-row frame of per-column counts into (column_name, value) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, {value})")


def feed_required_nulls(feed: DataFrame) -> DataFrame:
    """NULL rows per required feed column (always eight rows); empty strings are not NULL."""
    counts = feed.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in REQUIRED_FEED_COLUMNS])
    return _unpivot_counts(counts, REQUIRED_FEED_COLUMNS, "null_rows")


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """For each of the 50 feed columns: NULL rows and the exact number of distinct non-NULL values.

    Values are compared as their canonical text (decimals keep their scale,
    dates are ISO days), which equals comparing them by value. The distinct
    step de-duplicates inside each map task, so a frequent value costs one
    row per task, not one per occurrence.
    """
    nulls = _unpivot_counts(
        feed.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in FEED_NAMES]),
        FEED_NAMES, "null_rows",
    )
    values = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in FEED_NAMES])
        ).alias("cell")
    ).select("cell.column_name", "cell.value").where(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return nulls.join(distinct, "column_name", "left").select(
        "column_name", "null_rows",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
    )


def feed_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Rows identical in all 50 columns that occur more than once, with their number of copies.

    Most rows are unique, so grouping by all columns would shuffle the whole
    feed. Instead a first pass shuffles only a 64-bit hash of each row with
    its count; rows whose hash occurs more than once are the candidates, and
    only they are grouped by their full values, so a hash collision never
    reports rows that differ.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in FEED_NAMES]).alias("_h")
    repeated = feed.select(row_hash).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select("_h")
    candidates = lookup_join(feed.select("*", row_hash), materialize(repeated), "_h", "left_semi").drop("_h")
    return candidates.groupBy(*FEED_NAMES).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def prior_key_duplicates(prior_customers: DataFrame, prior_products: DataFrame) -> DataFrame:
    """Non-NULL natural keys held by more than one row of the existing dimensions."""
    customers = duplicate_keys(prior_customers, ["customer_id"]).select(
        F.lit("prior_customers").alias("table_name"), F.col("customer_id").alias("key_value"), "rows")
    products = duplicate_keys(prior_products, ["product_id"]).select(
        F.lit("prior_products").alias("table_name"), F.col("product_id").alias("key_value"), "rows")
    return customers.unionByName(products)


def _unknown_keys(feed: DataFrame, source: str, prior: DataFrame, key: str) -> DataFrame:
    per_key = feed.where(F.col(source).isNotNull()).groupBy(F.col(source).alias(key)).agg(
        F.count(F.lit(1)).alias("feed_rows"), F.min("sale_date").alias("first_sale_date"))
    known = prior.select(key).where(F.col(key).isNotNull()).distinct()
    return per_key.join(known, key, "left_anti")


def feed_unknown_products(feed: DataFrame, prior_products: DataFrame) -> DataFrame:
    """Feed product ids with no row in the existing product dimension."""
    return _unknown_keys(feed, "sale_product_id", prior_products, "product_id")


def feed_unknown_customers(feed: DataFrame, prior_customers: DataFrame) -> DataFrame:
    """Feed customer ids with no row in the existing customer dimension."""
    return _unknown_keys(feed, "sale_customer_id", prior_customers, "customer_id")


def total_price_mismatch(feed: DataFrame) -> DataFrame:
    """Products whose line totals differ from price times quantity, with the summed gap."""
    checkable = feed.where(
        F.col("product_price").isNotNull() & F.col("sale_quantity").isNotNull()
        & F.col("sale_total_price").isNotNull()
    )
    expected = F.col("product_price") * F.col("sale_quantity")
    mismatched = F.col("sale_total_price") != expected
    per = checkable.groupBy(F.col("sale_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(mismatched).cast("long").alias("mismatched_rows"),
        F.sum(F.when(mismatched, expected - F.col("sale_total_price"))).alias("_gap"),
    )
    return per.where(F.col("mismatched_rows") > 0).select(
        "product_id", "checked_rows", "mismatched_rows", F.col("_gap").cast("decimal(22,2)").alias("gap"))


def natural_key_conflicts(feed: DataFrame) -> DataFrame:
    """Natural keys whose feed rows disagree on the attributes the star dimension keeps."""
    parts = []
    for entity, dim in (("customer", STAR_CUSTOMER), ("seller", STAR_SELLER), ("product", STAR_PRODUCT),
                        ("store", STAR_STORE), ("supplier", STAR_SUPPLIER)):
        sources = [s for s, _ in dim.attributes]
        per_tuple = feed.where(F.col(dim.key_source).isNotNull()).groupBy(dim.key_source, *sources).agg(
            F.count(F.lit(1)).alias("_rows"))
        per_key = per_tuple.groupBy(dim.key_source).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("rows"))
        parts.append(per_key.where(F.col("variants") >= 2).select(
            F.lit(entity).alias("entity"), F.col(dim.key_source).cast("string").alias("key_value"),
            "variants", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_price_spread(feed: DataFrame) -> DataFrame:
    """Per product: lines, priced lines, lowest and highest price, and distinct prices."""
    return feed.where(F.col("sale_product_id").isNotNull()).groupBy(
        F.col("sale_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("product_price").alias("priced_lines"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.count_distinct("product_price").alias("distinct_prices"),
    )


def customer_attribute_history(feed: DataFrame) -> DataFrame:
    """Each customer's (email, country) versions as validity periods.

    Rows are reduced to distinct (customer, date, email, country) first: a
    repeated row never starts a version, and the window per customer then
    holds at most one row per sale day and variant, however many lines a
    busy customer has.
    """
    rows = feed.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id"), "sale_date",
        F.col("customer_email").alias("email"), F.col("customer_country").alias("country"),
    ).distinct()
    order = Window.partitionBy("customer_id").orderBy(
        F.col("sale_date").asc_nulls_first(), F.col("email").asc_nulls_first(), F.col("country").asc_nulls_first())
    same = (F.lag("email").over(order).eqNullSafe(F.col("email"))
            & F.lag("country").over(order).eqNullSafe(F.col("country")))
    starts = rows.withColumn("_start", F.row_number().over(order) == 1).withColumn(
        "_new", F.col("_start") | ~F.coalesce(same, F.lit(False)))
    first_rows = starts.where("_new").select("customer_id", "email", "country", F.col("sale_date").alias("valid_from"))
    versions = Window.partitionBy("customer_id").orderBy("valid_from", F.col("email").asc_nulls_first(),
                                                          F.col("country").asc_nulls_first())
    return first_rows.select(
        "customer_id",
        F.row_number().over(versions).cast("int").alias("version"),
        "email", "country", "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"),
    )


def customer_name_variants(feed: DataFrame) -> DataFrame:
    """First names of one customer spelled several ways that differ only in case or outer spaces."""
    rows = feed.where(F.col("sale_customer_id").isNotNull() & F.col("customer_first_name").isNotNull())
    per = rows.groupBy(
        F.col("sale_customer_id").alias("customer_id"),
        strip_lower(F.col("customer_first_name")).alias("normalized_name"),
    ).agg(F.count_distinct("customer_first_name").alias("spellings"), F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("spellings") >= 2)


def pet_type_category_revenue(feed: DataFrame) -> DataFrame:
    """Revenue, lines and distinct buyers per (buyer's pet type, product animal group)."""
    return feed.groupBy("customer_pet_type", "pet_category").agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sale_customer_id").alias("customers"),
    )


def product_supplier_revenue_split(feed: DataFrame) -> DataFrame:
    """Revenue of each product split by the supplier named on its lines."""
    per = feed.where(F.col("sale_product_id").isNotNull() & F.col("supplier_name").isNotNull()).groupBy(
        F.col("sale_product_id").alias("product_id"), "supplier_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"))
    suppliers = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return per.select("product_id", "supplier_name", "lines", "revenue", suppliers.cast("long").alias("suppliers"))


def expired_product_sales(feed: DataFrame) -> DataFrame:
    """Sale lines dated after the product's expiry date, per product."""
    expired = feed.where(F.col("sale_date") > F.col("product_expiry_date"))
    return expired.groupBy(F.col("sale_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("expired_lines"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("expired_revenue"),
        F.max("product_expiry_date").alias("last_expiry_date"),
    )


def prior_customer_changes(prior_customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Existing customers whose email or country in the feed's latest sale differs from the dimension.

    The latest sale is the row with the latest sale date (rows without a
    date are ignored), ties broken by email then country, ascending, NULLs
    first; NULLs compare equal to each other. These are the rows a
    history-keeping dimension update would close and reopen.
    """
    rows = feed.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id"), "sale_date",
        F.col("customer_email").alias("feed_email"), F.col("customer_country").alias("feed_country"))
    order = [F.col("sale_date").desc(), F.col("feed_email").asc_nulls_first(), F.col("feed_country").asc_nulls_first()]
    latest = rows.withColumn("_r", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))).where(
        "_r = 1").select("customer_id", F.col("sale_date").alias("last_sale_date"), "feed_email", "feed_country")
    prior = prior_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_sk", "customer_id", F.col("email").alias("prior_email"), F.col("country").alias("prior_country"))
    joined = prior.join(latest, "customer_id")
    changed = ~F.col("prior_email").eqNullSafe(F.col("feed_email")) | ~F.col("prior_country").eqNullSafe(
        F.col("feed_country"))
    return joined.where(changed).select("customer_id", "customer_sk", "prior_email", "prior_country",
                                        "feed_email", "feed_country", "last_sale_date")


def product_price_history(feed: DataFrame) -> DataFrame:
    """Each product's unit price as validity periods.

    Rows with a product id and a sale date, ordered by date then price
    (NULLs first); a version is a run of equal prices (NULLs equal). Rows
    are first reduced to distinct (product, date, price), so a product on
    many lines keeps at most one row per sale day and price.
    """
    rows = feed.where(F.col("sale_product_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        F.col("sale_product_id").alias("product_id"), "sale_date", F.col("product_price").alias("price")).distinct()
    order = Window.partitionBy("product_id").orderBy(F.col("sale_date").asc(), F.col("price").asc_nulls_first())
    same = F.lag("price").over(order).eqNullSafe(F.col("price"))
    starts = rows.withColumn("_new", (F.row_number().over(order) == 1) | ~F.coalesce(same, F.lit(False))).where("_new")
    versions = Window.partitionBy("product_id").orderBy("sale_date", F.col("price").asc_nulls_first())
    return starts.select(
        "product_id", F.row_number().over(versions).cast("int").alias("version"), "price",
        F.col("sale_date").alias("valid_from"), F.lead("sale_date").over(versions).alias("valid_to"))


def store_name_variants(feed: DataFrame) -> DataFrame:
    """Store names that differ only in case or surrounding white space, with their rows and revenue.

    Each such group is one store that the star model keeps as several rows
    (store names are compared exactly there); the output shows which names to
    merge. Normal form: outer Unicode white space removed, then lower case.
    """
    rows = feed.where(F.col("store_name").isNotNull())
    per = rows.groupBy(strip_lower(F.col("store_name")).alias("normalized_name")).agg(
        F.count_distinct("store_name").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"),
    )
    return per.where(F.col("spellings") >= 2)
