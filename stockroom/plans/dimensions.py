"""Merging the feed's customers and products into dimensions that already exist.

Known keys keep their rows unchanged, surrogate key included. Each new
natural key is added once, with the attributes of its earliest sale (the
star dimensions' rule), and new surrogate keys continue after the largest
existing one in natural-key order. Merging a table with its own output adds
nothing, so a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.joins import lookup_join
from stockroom.operators.keys import asc_nulls_first, materialize, surrogate_key
from stockroom.plans.feed_quality import customer_attribute_history
from stockroom.plans.star import winners
from stockroom.schemas import STAR_CUSTOMER, STAR_PRODUCT, Dimension
from stockroom.sources.sinks import replace_tables


def new_members(prior: DataFrame, feed: DataFrame, dim: Dimension, extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows for the feed's non-NULL keys that ``prior`` lacks, with its columns and the next surrogate keys.

    ``extra`` gives values for columns that the feed doesn't fill.
    """
    known = prior.select(dim.key).where(F.col(dim.key).isNotNull())
    new = winners(feed, dim).where(F.col(dim.key).isNotNull()).join(known, dim.key, "left_anti").withColumns(extra or {})
    top = prior.agg(F.max(dim.surrogate)).first()[0] or 0
    keyed = surrogate_key(new.select(*[c for c in prior.columns if c != dim.surrogate]), dim.surrogate,
                          asc_nulls_first([dim.key]), offset=int(top))
    return keyed.select(*prior.columns)


def _merge(prior: DataFrame, feed: DataFrame, dim: Dimension, extra: dict[str, Column]) -> DataFrame:
    return prior.unionByName(new_members(prior, feed, dim, extra))


def merge_customer_dimension(prior_customers: DataFrame, feed: DataFrame) -> DataFrame:
    """The existing customer dimension plus the feed's new customers."""
    return _merge(prior_customers, feed, STAR_CUSTOMER, {})


def merge_product_dimension(prior_products: DataFrame, feed: DataFrame) -> DataFrame:
    """The existing product dimension plus the feed's new products (supplier link left NULL)."""
    return _merge(prior_products, feed, STAR_PRODUCT, {"supplier_id": F.lit(None).cast("long")})


def customer_history(prior_customers: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per version of a customer's email and country, with the dates it holds for.

    An existing row is its customer's first version and keeps its surrogate key;
    the feed's versions follow, each with a fresh key, except a first one that
    repeats the existing row. Other attributes stay as known, or come from the
    earliest sale for new customers. If existing rows share a customer id, the
    one with the largest key is continued and the others are closed.
    """
    columns = prior_customers.columns
    ranked = prior_customers.withColumn("_rank", F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.col("customer_sk").desc())))
    goes_on = F.col("customer_id").isNotNull() & (F.col("_rank") == 1)
    known = ranked.where(goes_on).select("customer_id", F.struct(*columns).alias("_known"))

    seen = winners(feed, STAR_CUSTOMER).where(F.col("customer_id").isNotNull())
    versions = customer_attribute_history(feed).select(
        "customer_id", "version", F.struct("email", "country", "valid_from").alias("_version"))
    every = seen.join(versions, "customer_id", "left").join(known, "customer_id", "left")
    repeats = F.col("version").isNull() | (
        (F.col("version") == 1) & F.col("_version.email").eqNullSafe(F.col("_known.email"))
        & F.col("_version.country").eqNullSafe(F.col("_known.country")))
    fresh = every.where(F.col("_known").isNull() | ~repeats)
    attributes = [c for c in columns if c not in ("customer_sk", "customer_id", "email", "country")]
    fresh = fresh.select(
        "customer_id", F.coalesce("version", F.lit(1)).alias("version"),
        *[F.when(F.col("_known").isNotNull(), F.col(f"_known.{c}")).otherwise(F.col(c)).alias(c) for c in attributes],
        *[F.when(F.col("_version").isNotNull(), F.col(f"_version.{c}")).otherwise(F.col(c)).alias(c) for c in ("email", "country")],
        F.col("_version.valid_from").alias("valid_from"))
    top = prior_customers.agg(F.max("customer_sk")).first()[0] or 0
    keyed = surrogate_key(fresh, "customer_sk", asc_nulls_first(["customer_id", "version"]), offset=int(top))

    undated = F.lit(None).cast("date").alias("valid_from")
    chain = keyed.unionByName(ranked.where(goes_on).select(*columns, F.lit(0).alias("version"), undated))
    following = Window.partitionBy("customer_id").orderBy("version")
    dated = chain.select(*columns, "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
                         F.lead("version").over(following).isNull().alias("is_current"))
    others = ranked.where(~goes_on).select(
        *columns, undated, F.lit(None).cast("date").alias("valid_to"), F.col("customer_id").isNull().alias("is_current"))
    return dated.unionByName(others)


def sales_with_history(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale with the key, email and country of its customer's version on that day.

    ``history`` is the result of :func:`customer_history`. The versions of a
    customer travel as one sorted list, so a sale meets its customer once and
    never becomes a row per version; adaptive execution splits busy customers.
    Sales without a date or customer keep their row, with NULL attributes.
    """
    superseded = F.col("valid_from").isNull() & F.col("valid_to").isNull() & ~F.col("is_current")
    version = F.struct("valid_from", "valid_to", "customer_sk", "email", "country")
    versions = history.where(F.col("customer_id").isNotNull() & ~superseded).groupBy("customer_id").agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    sales = feed.select("sale_date", F.col("sale_customer_id").alias("customer_id"), F.col("sale_product_id").alias("product_id"), "store_name",
                        F.col("sale_quantity").alias("quantity"), F.col("sale_total_price").alias("total_price"))
    held = lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= F.col("sale_date"))) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("sale_date")))
    found = lookup_join(sales, materialize(versions), "customer_id", "left").withColumn("_held", F.get(F.filter("_versions", held), 0))
    known = F.col("sale_date").isNotNull()
    return found.select(*sales.columns, *(F.when(known, F.col(f"_held.{c}")).alias(c) for c in ("customer_sk", "email", "country")))


def replace_dimension(merged: DataFrame, path: str) -> int:
    """Store the merged dimension at ``path``, which may be where the prior table was read from.

    Readers of the folder that ``current_version`` names see the old dimension
    until the new one is complete. Returns the number of rows written.
    """
    fixed = materialize(merged)
    replace_tables({"dimension": fixed}, path)
    return fixed.count()
