"""Sales reports over the star model.

Every report aggregates the fact on its dimension key first (a partial
aggregate per map task, so a hot product or customer collapses before the
shuffle) and only then joins the much smaller per-key result to the
dimension. The per-key totals come from :meth:`StarView.totals`, so a job
publishing many reports can compute each of them once. "Revenue" is always the sum of the recorded line totals.
Sums skip NULLs and are NULL when every summed value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import ratio, relative_change
from stockroom.operators.ranking import top_k, top_k_per_group
from stockroom.operators.stats import pearson
from stockroom.plans.star import StarView


def _revenue(name: str = "revenue"):
    return F.sum("total_price").alias(name)


def _units(name: str = "quantity"):
    return F.sum("quantity").alias(name)


def _best(star: StarView, per: DataFrame, dimension: DataFrame, key: str, name: str, by: str, k: int) -> DataFrame:
    """The ``k`` rows of ``per`` with the largest ``by`` (ties: smallest ``name``), with their dimension columns.

    Totals are ranked first. Only ``k`` keys reach the dimension, as a filter
    that Spark pushes down to the scan, so the dimension is built for them alone.
    """
    order = [F.col(by).desc_nulls_last(), F.col(name).asc_nulls_first()]
    ranked = top_k(star.with_natural_key(per, dimension, key, name), k, order).drop(name)
    rows = ranked.collect()
    best = per.sparkSession.createDataFrame(rows, ranked.schema)
    members = dimension.where(F.col(key).isin([row[key] for row in rows]))
    return top_k(best.join(members, key), k, order)


# Products

def top10_products(star: StarView) -> DataFrame:
    """The ten products with the most units sold; ties go to the smaller product id."""
    per = star.totals("product_key").select(
        "product_key", F.col("quantity").alias("total_quantity"), F.col("revenue").alias("total_revenue"))
    ranked = _best(star, per, star.product, "product_key", "product_id", "total_quantity", 10)
    return ranked.select("product_id", "name", "category", "total_quantity", "total_revenue")


def _product_totals(star: StarView) -> DataFrame:
    return star.totals("product_key").select("product_key", "quantity", "revenue", "lines")


def revenue_by_category(star: StarView) -> DataFrame:
    """Revenue per product category (NULL its own group), largest first."""
    per = _product_totals(star).join(star.product.select("product_key", "category"), "product_key")
    out = per.groupBy("category").agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last())


def product_ratings(star: StarView) -> DataFrame:
    """Every product's rating and review count, as held by the product dimension."""
    return star.product.select("product_id", "name", "category", "rating", "reviews")


# Customers

def top10_customers(star: StarView) -> DataFrame:
    """The ten customers with the most revenue, with name and country; ties go to the smaller customer id."""
    per = star.totals("customer_key").select("customer_key", F.col("revenue").alias("total_spent"))
    ranked = _best(star, per, star.customer, "customer_key", "customer_id", "total_spent", 10)
    return ranked.select("customer_id", "first_name", "last_name", "country", "total_spent")


def customers_by_country(star: StarView) -> DataFrame:
    """Distinct customer ids per country of the customer dimension, largest first."""
    out = star.customer.groupBy("country").agg(F.count_distinct("customer_id").alias("num_customers"))
    return out.orderBy(F.col("num_customers").desc())


def _avg_check(star: StarView, key: str) -> DataFrame:
    return star.totals(key).select(key, "revenue", "priced")


def avg_check_by_customer(star: StarView) -> DataFrame:
    """Revenue over the number of sale lines that carry a quantity, per customer."""
    per = star.with_natural_key(_avg_check(star, "customer_key"), star.customer, "customer_key", "customer_id")
    return per.select("customer_id", ratio(F.col("revenue"), F.col("priced")).alias("avg_check"))


# Time

def monthly_trends(star: StarView) -> DataFrame:
    """Revenue and units per calendar month with sales, in date order."""
    per_day = star.totals("date_key").select("date_key", "revenue", "quantity")
    dated = star.with_calendar(per_day, ("year", "month"))
    out = dated.groupBy("year", "month").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
    )
    return out.orderBy("year", "month")


def yearly_trends(star: StarView) -> DataFrame:
    """Revenue and units per calendar year with sales, in year order."""
    per_day = star.totals("date_key").select("date_key", "revenue", "quantity")
    dated = star.with_calendar(per_day, ("year",))
    out = dated.groupBy("year").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
    )
    return out.orderBy("year")


def yoy_trends_by_month(star: StarView) -> DataFrame:
    """Each month against the same month of the latest earlier year with sales.

    The previous revenue and the change are 0 when there is no such month,
    its revenue is NULL or 0, or this month's revenue is NULL.
    """
    monthly = monthly_trends(star)
    previous = F.lag("revenue").over(Window.partitionBy("month").orderBy("year"))
    with_prev = monthly.withColumn("_prev", previous)
    prev = F.coalesce(F.col("_prev"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    change = F.coalesce(relative_change(F.col("revenue"), F.col("_prev")), F.lit(0.0))
    return with_prev.select("year", "month", "revenue", prev.alias("prev_year_revenue"),
                            change.alias("diff_change")).orderBy("year", "month")


def avg_order_size_by_month(star: StarView) -> DataFrame:
    """Revenue per unit sold in each month (not per order)."""
    monthly = monthly_trends(star)
    return monthly.select("year", "month", ratio(F.col("revenue"), F.col("quantity")).alias("avg_order_size"))


def cumulative_monthly_revenue(star: StarView) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals.

    The running windows run over the monthly table, one row per month.
    """
    monthly = monthly_trends(star)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    alltime = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(ytd).cast("decimal(20,2)").alias("year_to_date_revenue"),
        F.sum("revenue").over(alltime).cast("decimal(20,2)").alias("running_revenue"),
    ).orderBy("year", "month")


# Stores

def top5_stores(star: StarView) -> DataFrame:
    """The five stores (by name) with the most revenue, with city and country; ties by name."""
    per = star.totals("store_key").select("store_key", "revenue")
    ranked = _best(star, per, star.store, "store_key", "name", "revenue", 5)
    return ranked.select("name", "city", "country", "revenue")


def sales_by_city_country(star: StarView) -> DataFrame:
    """Revenue and units per store city and country, largest revenue first; no subtotals."""
    per = star.totals("store_key").select("store_key", "revenue", "quantity")
    placed = per.join(star.store.select("store_key", "city", "country"), "store_key")
    out = placed.groupBy("city", "country").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last())


def avg_check_by_store(star: StarView) -> DataFrame:
    """Revenue over the number of sale lines that carry a quantity, per store."""
    per = star.with_natural_key(_avg_check(star, "store_key"), star.store, "store_key", "name")
    return per.select("name", ratio(F.col("revenue"), F.col("priced")).alias("avg_check"))


def store_weekday_revenue(star: StarView) -> DataFrame:
    """Revenue and sale lines per store and weekday (Sunday = 1)."""
    per = star.sales.groupBy("store_key", "date_key").agg(_revenue(), F.count(F.lit(1)).alias("lines"))
    dated = star.with_calendar(per, ("weekday",))
    named = star.with_natural_key(dated, star.store, "store_key", "name")
    return named.groupBy("name", "weekday").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
    )


# Suppliers: a product's sales all go to the supplier of its earliest sale.

def _supplier_sales(star: StarView) -> DataFrame:
    per = _product_totals(star)
    linked = per.join(star.product.select("product_key", "supplier_key", "price"), "product_key")
    return linked.join(star.supplier.select("supplier_key", "name", "city", "country"), "supplier_key")


def top5_suppliers(star: StarView) -> DataFrame:
    """The five suppliers with the most revenue from their products' sales; ties by name."""
    per = _supplier_sales(star).groupBy("name", "city", "country").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return top_k(per, 5, [F.col("revenue").desc_nulls_last(), F.col("name").asc_nulls_first()])


def avg_price_by_supplier(star: StarView) -> DataFrame:
    """Mean product-dimension price over a supplier's sale lines (a product weighs by its lines)."""
    per = _supplier_sales(star)
    priced = F.col("price").isNotNull()
    out = per.groupBy("name").agg(
        F.sum(F.when(priced, F.col("price") * F.col("lines"))).alias("_amount"),
        F.sum(F.when(priced, F.col("lines"))).alias("_lines"),
    )
    return out.select("name", ratio(F.col("_amount"), F.col("_lines")).alias("avg_price"))


def sales_by_supplier_country(star: StarView) -> DataFrame:
    """Revenue and units per supplier country, largest revenue first."""
    out = _supplier_sales(star).groupBy("country").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last())


# Product quality

def highest_rated_products(star: StarView) -> DataFrame:
    """The ten highest-rated products, unrated last; ties by product id."""
    ranked = top_k(star.product, 10, [F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_first()])
    return ranked.select("product_id", "name", "rating")


def lowest_rated_products(star: StarView) -> DataFrame:
    """The ten lowest ratings, unrated products first."""
    ranked = top_k(star.product, 10, [F.col("rating").asc_nulls_first(), F.col("product_id").asc_nulls_first()])
    return ranked.select("product_id", "name", "rating")


def top_reviewed_products(star: StarView) -> DataFrame:
    """The ten products with the most reviews, NULL counts last; ties by product id."""
    ranked = top_k(star.product, 10, [F.col("reviews").desc_nulls_last(), F.col("product_id").asc_nulls_first()])
    return ranked.select("product_id", "name", "reviews")


def rating_sales_correlation(star: StarView) -> DataFrame:
    """Pearson correlation of rating and units sold over products with sales; NULLs count as 0."""
    per = star.totals("product_key").select("product_key", "quantity")
    rated = per.join(star.product.select("product_key", "rating"), "product_key")
    return pearson(rated, "rating", "quantity", "rating_sales_correlation")


# Further analyses over the star

def top_products_per_category(star: StarView) -> DataFrame:
    """The three products with the most revenue in each category; ties by product id."""
    per = star.totals("product_key").select("product_key", "revenue")
    named = per.join(star.product.select("product_key", "product_id", "name", "category"), "product_key")
    ranked = top_k_per_group(named, ["category"], 3,
                             [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first()])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "name", "revenue")


def customer_rfm(star: StarView) -> DataFrame:
    """Recency (last sale date), frequency (sale days, lines) and spend per customer."""
    per_day = star.sales.groupBy("customer_key", "date_key").agg(
        F.count(F.lit(1)).alias("lines"), _revenue("spent"))
    dated = star.with_calendar(per_day, ("sale_date",))
    per = dated.groupBy("customer_key").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("sale_days"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("spent").cast("decimal(20,2)").alias("spent"),
    )
    named = star.with_natural_key(per, star.customer, "customer_key", "customer_id")
    return named.select("customer_id", "last_sale_date", "sale_days", "lines", "spent")


def first_purchase_cohorts(star: StarView) -> DataFrame:
    """Customers and revenue per (first-purchase month, months since it)."""
    per_day = star.sales.groupBy("customer_key", "date_key").agg(_revenue())
    dated = star.with_calendar(per_day, ("sale_date",))
    per_month = dated.groupBy("customer_key", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    cohorts = per_month.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    joined = per_month.join(cohorts, "customer_key")
    since = F.months_between("month", "cohort_month").cast("int")
    return joined.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def seller_performance(star: StarView) -> DataFrame:
    """Revenue, lines, distinct customers and distinct stores per seller."""
    per = star.sales.groupBy("seller_key").agg(
        _revenue(),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("store_key").alias("stores"),
    )
    named = per.join(star.seller.select("seller_key", "seller_id", "first_name", "last_name"), "seller_key")
    return named.select("seller_id", "first_name", "last_name", "revenue", "lines", "customers", "stores")


def _year_category(star: StarView, parts: tuple[str, ...]) -> DataFrame:
    per = star.sales.groupBy("date_key", "product_key").agg(_revenue(), _units())
    dated = star.with_calendar(per, parts)
    return dated.join(star.product.select("product_key", "category"), "product_key")


def category_revenue_rollup(star: StarView) -> DataFrame:
    """Revenue and units per (year, category), per year, and in total.

    The rollup runs over the (year, category) aggregate, so its row
    expansion touches one row per group instead of one per sale.
    """
    base = _year_category(star, ("year",)).groupBy("year", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    rolled = base.rollup("year", "category").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("year_category"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("grouping_level"), "year", "category", "revenue", "quantity")


def category_monthly_share(star: StarView) -> DataFrame:
    """Each category's share of its month's revenue."""
    base = _year_category(star, ("year", "month")).groupBy("year", "month", "category").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return base.select("year", "month", "category", "revenue",
                       ratio(F.col("revenue"), month_total).alias("share"))


def store_monthly_revenue(star: StarView) -> DataFrame:
    """Revenue, units and sale lines per store and calendar month."""
    per = star.sales.groupBy("store_key", "date_key").agg(_revenue(), _units(), F.count(F.lit(1)).alias("lines"))
    dated = star.with_calendar(per, ("year", "month"))
    named = star.with_natural_key(dated, star.store, "store_key", "name")
    return named.groupBy("name", "year", "month").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("lines").cast("long").alias("lines"),
    )


REPORTS = {
    "top10_products": top10_products,
    "revenue_by_category": revenue_by_category,
    "product_ratings": product_ratings,
    "top10_customers": top10_customers,
    "customers_by_country": customers_by_country,
    "avg_check_by_customer": avg_check_by_customer,
    "monthly_trends": monthly_trends,
    "yearly_trends": yearly_trends,
    "yoy_trends_by_month": yoy_trends_by_month,
    "avg_order_size_by_month": avg_order_size_by_month,
    "top5_stores": top5_stores,
    "sales_by_city_country": sales_by_city_country,
    "avg_check_by_store": avg_check_by_store,
    "top5_suppliers": top5_suppliers,
    "avg_price_by_supplier": avg_price_by_supplier,
    "sales_by_supplier_country": sales_by_supplier_country,
    "highest_rated_products": highest_rated_products,
    "lowest_rated_products": lowest_rated_products,
    "rating_sales_correlation": rating_sales_correlation,
    "top_reviewed_products": top_reviewed_products,
}
