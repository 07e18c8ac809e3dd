"""Star model: five keyed dimensions, a date dimension and the sales fact.

Each keyed dimension holds one row per natural key of the feed, with the
attributes of the key's earliest sale (NULL dates count as earliest; ties are
broken by the listed attributes, ascending, NULLs first). Surrogate keys
number the rows 1..n in natural-key order, NULL key first.

Reports are written once, against :class:`StarView`, whose join columns are
named ``<dimension>_key``. A view over stored star tables uses the surrogate
keys; a view built straight from the feed uses the natural keys, which
identify the same rows one-to-one and need no dense numbering pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import calendar_parts
from stockroom.operators.concurrent import run_all
from stockroom.operators.joins import lookup_join, lookup_joins
from stockroom.operators.keys import asc_nulls_first, first_per_key, surrogate_key
from stockroom.schemas import (
    STAR_CUSTOMER,
    STAR_DATE_COLUMNS,
    STAR_PRODUCT,
    STAR_SALES_COLUMNS,
    STAR_SELLER,
    STAR_STORE,
    STAR_SUPPLIER,
    Dimension,
)
from stockroom.sources.sinks import current_version

# Feed columns that every fact row must carry; rows missing one are left out.
FACT_KEYS = ("sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "store_name",
             "supplier_name")


def feed_columns_for_star() -> list[str]:
    """The feed columns that the star tables read."""
    cols = {"sale_date", "sale_quantity", "sale_total_price", "product_price"}
    for dim in (STAR_CUSTOMER, STAR_SELLER, STAR_PRODUCT, STAR_STORE, STAR_SUPPLIER):
        cols.add(dim.key_source)
        cols.update(src for src, _ in dim.attributes)
    return sorted(cols)


def winners(feed: DataFrame, dim: Dimension) -> DataFrame:
    """One row per natural key with the attributes of its earliest sale, renamed for the dimension."""
    sources = [src for src, _ in dim.attributes]
    order = asc_nulls_first(["sale_date", *sources])
    picked = first_per_key(feed.select(dim.key_source, "sale_date", *sources), [dim.key_source], order)
    return picked.select(
        F.col(dim.key_source).alias(dim.key),
        *[F.col(src).alias(target) for src, target in dim.attributes],
    )


def _keyed(df: DataFrame, dim: Dimension) -> DataFrame:
    return surrogate_key(df, dim.surrogate, asc_nulls_first([dim.key]))


def star_customer(feed: DataFrame) -> DataFrame:
    """Customers: one row per customer id with its earliest sale's attributes."""
    return _keyed(winners(feed, STAR_CUSTOMER), STAR_CUSTOMER).select(*STAR_CUSTOMER.columns)


def star_seller(feed: DataFrame) -> DataFrame:
    """Sellers: one row per seller id with its earliest sale's attributes."""
    return _keyed(winners(feed, STAR_SELLER), STAR_SELLER).select(*STAR_SELLER.columns)


def star_store(feed: DataFrame) -> DataFrame:
    """Stores: one row per store name with its earliest sale's attributes; store_id stays NULL."""
    keyed = _keyed(winners(feed, STAR_STORE), STAR_STORE)
    return keyed.withColumn("store_id", F.lit(None).cast("long")).select(*STAR_STORE.columns)


def star_supplier(feed: DataFrame) -> DataFrame:
    """Suppliers: one row per supplier name with its earliest sale's attributes."""
    return _keyed(winners(feed, STAR_SUPPLIER), STAR_SUPPLIER).select(*STAR_SUPPLIER.columns)


def star_product(feed: DataFrame, supplier: DataFrame | None = None) -> DataFrame:
    """Products with a link to the supplier named on the product's earliest sale.

    ``supplier`` is the star supplier dimension; it is built from ``feed``
    when not given. A NULL supplier name leaves ``supplier_id`` NULL.
    """
    if supplier is None:
        supplier = star_supplier(feed)
    return link_supplier(_keyed(winners(feed, STAR_PRODUCT), STAR_PRODUCT), supplier)


def link_supplier(products: DataFrame, supplier: DataFrame) -> DataFrame:
    """Replace each product's winning supplier name by that supplier's surrogate key."""
    links = supplier.select(F.col("name").alias("supplier_name"), F.col("supplier_sk").alias("supplier_id"))
    return lookup_join(products, links, "supplier_name", "left").select(*STAR_PRODUCT.columns)


def star_date(feed: DataFrame) -> DataFrame:
    """One row per sale date seen (NULL included), numbered in date order, NULL first."""
    dates = feed.select("sale_date").distinct()
    keyed = surrogate_key(dates, "date_sk", asc_nulls_first(["sale_date"]))
    parts = calendar_parts(F.col("sale_date"))
    return keyed.select("date_sk", "sale_date", *[parts[c].alias(c) for c in STAR_DATE_COLUMNS[2:]])


def fact_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that become fact rows, projected to the natural keys and measures.

    Every dimension is built from the same feed, so a row whose six keys are
    all non-NULL always finds its dimension rows; the supplier, which adds no
    column, therefore reduces to a NULL check instead of a join.
    """
    present = F.lit(True)
    for c in FACT_KEYS:
        present = present & F.col(c).isNotNull()
    return feed.where(present).select(
        "sale_date",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
        "store_name",
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        F.col("product_price").alias("price"),
    )


def star_sales(feed: DataFrame, date: DataFrame, customer: DataFrame, seller: DataFrame,
               product: DataFrame, store: DataFrame, offset: int = 0) -> DataFrame:
    """The fact: feed rows with all keys present, pointing at the dimensions by surrogate key.

    Rows are numbered from ``offset`` + 1.

    Each dimension lookup is a narrow (natural key, surrogate key) table;
    it is broadcast when its row count is within the limit and otherwise
    joined by shuffle, where adaptive execution splits hot fact keys.
    """
    fact = fact_rows(feed)
    lookups = (
        (date.select("sale_date", "date_sk"), "sale_date"),
        (customer.select(F.col("customer_id").alias("sale_customer_id"), "customer_sk"), "sale_customer_id"),
        (seller.select(F.col("seller_id").alias("sale_seller_id"), "seller_sk"), "sale_seller_id"),
        (product.select(F.col("product_id").alias("sale_product_id"), "product_sk"), "sale_product_id"),
        (store.select(F.col("name").alias("store_name"), "store_sk"), "store_name"),
    )
    fact = lookup_joins(fact, [(lookup.where(F.col(key).isNotNull()), key) for lookup, key in lookups])
    measures = fact.select("date_sk", "customer_sk", "seller_sk", "product_sk", "store_sk", "quantity",
                           "total_price", "price")
    keyed = surrogate_key(measures, "sale_sk", asc_nulls_first(measures.columns), offset=offset)
    return keyed.withColumn("sale_id", F.lit(None).cast("long")).select(*STAR_SALES_COLUMNS)


STAR_TABLES = ("star_customer", "star_seller", "star_product", "star_store", "star_supplier",
               "star_date", "star_sales")


def build_star(feed: DataFrame, read_once: bool = True) -> dict[str, DataFrame]:
    """All seven star tables; the independent dimensions are built as concurrent jobs.

    With ``read_once`` the projected feed is persisted and filled by one
    pass, so the seven tables read the source once. On a very large feed,
    ``read_once=False`` lets each table scan only its own columns instead,
    which reads a little more but keeps no feed-sized copy on the executors.
    Every dimension is checkpointed by its key numbering, so the fact's
    lookups read those copies.
    """
    staged = feed.select(*feed_columns_for_star())
    if read_once:
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
        staged.count()
    builders = {
        "star_supplier": star_supplier,
        "star_customer": star_customer,
        "star_seller": star_seller,
        "star_store": star_store,
        "star_date": star_date,
        "products": lambda f: _keyed(winners(f, STAR_PRODUCT), STAR_PRODUCT),
    }
    built = run_all([lambda b=b: b(staged) for b in builders.values()])
    tables = dict(zip(builders, built))
    tables["star_product"] = link_supplier(tables.pop("products"), tables["star_supplier"])
    tables["star_sales"] = star_sales(
        staged,
        tables["star_date"],
        tables["star_customer"],
        tables["star_seller"],
        tables["star_product"],
        tables["star_store"],
    )
    # Every table now reads its own checkpoint, not the staged feed.
    if read_once:
        staged.unpersist()
    return {name: tables[name] for name in STAR_TABLES}


@dataclass
class StarView:
    """The star as the reports see it: fact and dimensions joined on ``<dimension>_key``.

    ``sales`` has date_key, customer_key, seller_key, product_key, store_key,
    quantity, total_price and price. Each dimension has its ``_key`` column
    next to its stored columns; ``product`` also has ``supplier_key``.
    ``dated`` is true when ``date_key`` is the sale date itself, so calendar
    parts are computed instead of looked up.
    """

    sales: DataFrame
    customer: DataFrame
    seller: DataFrame
    product: DataFrame
    store: DataFrame
    supplier: DataFrame
    date: DataFrame
    dated: bool
    _totals: dict = field(default_factory=dict, repr=False)
    _kept: list = field(default_factory=list, repr=False)

    def totals(self, key: str) -> DataFrame:
        """Fact totals per ``key``: revenue, quantity, lines and priced (lines with a quantity).

        Sums skip NULLs and are NULL when every summed value is NULL. Reports
        that need fewer columns get the others pruned by the optimizer.
        """
        if key not in self._totals:
            self._totals[key] = self.sales.groupBy(key).agg(
                F.sum("total_price").alias("revenue"),
                F.sum("quantity").alias("quantity"),
                F.count(F.lit(1)).alias("lines"),
                F.count("quantity").alias("priced"),
            )
        return self._totals[key]

    def keep_totals(self, keys: tuple[str, ...] = ("product_key", "customer_key", "store_key", "date_key")) -> None:
        """Compute and keep the per-key totals, so that many reports read the fact once per key."""
        for key in keys:
            kept = self.totals(key).persist(StorageLevel.MEMORY_AND_DISK)
            self._totals[key] = kept
            self._kept.append(kept)
        run_all([lambda df=df: df.count() for df in self._kept])

    def release_totals(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()
        self._totals.clear()

    def with_natural_key(self, df: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
        """Add the natural key ``name`` of the dimension member that ``key`` points at.

        In a view over the feed it is the join key itself, so nothing is joined.
        """
        if self.dated:
            return df.withColumn(name, F.col(key))
        return df.join(dimension.select(key, name), key)

    def with_calendar(self, df: DataFrame, parts: tuple[str, ...]) -> DataFrame:
        """Add calendar columns (year, month, weekday, sale_date, ...) for ``date_key``."""
        if self.dated:
            derived = calendar_parts(F.col("date_key"))
            derived["sale_date"] = F.col("date_key")
            return df.select("*", *[derived[p].alias(p) for p in parts])
        lookup = self.date.select("date_key", *parts)
        return lookup_join(df, lookup, "date_key")


def natural_star(feed: DataFrame) -> StarView:
    """A star view straight from the feed, keyed by natural keys (no dense numbering)."""
    fact = fact_rows(feed).select(
        F.col("sale_date").alias("date_key"),
        F.col("sale_customer_id").alias("customer_key"),
        F.col("sale_seller_id").alias("seller_key"),
        F.col("sale_product_id").alias("product_key"),
        F.col("store_name").alias("store_key"),
        "quantity",
        "total_price",
        "price",
    )
    customer = winners(feed, STAR_CUSTOMER).withColumn("customer_key", F.col("customer_id"))
    seller = winners(feed, STAR_SELLER).withColumn("seller_key", F.col("seller_id"))
    product = (
        winners(feed, STAR_PRODUCT)
        .withColumn("product_key", F.col("product_id"))
        .withColumn("supplier_key", F.col("supplier_name"))
    )
    store = winners(feed, STAR_STORE).withColumn("store_key", F.col("name"))
    supplier = winners(feed, STAR_SUPPLIER).withColumn("supplier_key", F.col("name"))
    dates = feed.select("sale_date").distinct()
    parts = calendar_parts(F.col("sale_date"))
    date = dates.select(F.col("sale_date").alias("date_key"), "sale_date",
                        *[parts[c].alias(c) for c in STAR_DATE_COLUMNS[2:]])
    return StarView(fact, customer, seller, product, store, supplier, date, dated=True)


def stored_star(tables: dict[str, DataFrame]) -> StarView:
    """A star view over the seven stored star tables, keyed by surrogate keys."""
    sales = tables["star_sales"].select(
        F.col("date_sk").alias("date_key"),
        F.col("customer_sk").alias("customer_key"),
        F.col("seller_sk").alias("seller_key"),
        F.col("product_sk").alias("product_key"),
        F.col("store_sk").alias("store_key"),
        "quantity",
        "total_price",
        "price",
    )
    customer = tables["star_customer"].withColumn("customer_key", F.col("customer_sk"))
    seller = tables["star_seller"].withColumn("seller_key", F.col("seller_sk"))
    product = (
        tables["star_product"]
        .withColumn("product_key", F.col("product_sk"))
        .withColumn("supplier_key", F.col("supplier_id"))
    )
    store = tables["star_store"].withColumn("store_key", F.col("store_sk"))
    supplier = tables["star_supplier"].withColumn("supplier_key", F.col("supplier_sk"))
    date = tables["star_date"].withColumn("date_key", F.col("date_sk"))
    return StarView(sales, customer, seller, product, store, supplier, date, dated=False)


def read_star(spark: SparkSession, folder: str) -> StarView:
    """A star view over star tables stored as Parquet under ``folder``."""
    current = current_version(spark, folder)
    tables = {name: spark.read.parquet(f"{current}/{name}") for name in STAR_TABLES}
    return stored_star(tables)
