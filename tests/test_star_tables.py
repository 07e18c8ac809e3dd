"""Star tables match their expected-result SQL; surrogate keys are dense and ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockroom import runs
from stockroom.plans.star_sql import STAR_SQL

from .compare import check_against_sql


@pytest.mark.parametrize("name", ["star_customer", "star_seller", "star_product", "star_store",
                                  "star_supplier", "star_date"])
def test_dimension_matches_sql(spark, medium, name):
    check_against_sql(getattr(runs, name)(spark, medium), STAR_SQL[name], medium)


def test_sales_fact_matches_sql_and_keys_are_dense(spark, medium):
    from stockroom.plans.star_sql import STAR_SALES_SQL

    fact = runs.star_sales(spark, medium).cache()
    check_against_sql(fact, STAR_SALES_SQL, medium, drop=("sale_sk",))
    n = fact.count()
    stats = fact.agg(F.min("sale_sk"), F.max("sale_sk"), F.count_distinct("sale_sk")).first()
    assert tuple(stats) == (1, n, n)
    order = [F.col(c).asc_nulls_first() for c in ("date_sk", "customer_sk", "seller_sk", "product_sk",
                                                   "store_sk", "quantity", "total_price", "price")]
    w = Window.orderBy(*order)
    ranked = fact.select("sale_sk", F.rank().over(w).alias("r"), F.row_number().over(w).alias("rn"))
    # Each key falls inside the block of rows that tie with it in the ordering.
    bad = ranked.where((F.col("sale_sk") < F.col("r")) | (F.col("sale_sk") > F.col("r") + 1000000))
    assert bad.count() == 0
    tied_span = ranked.groupBy("r").agg(F.min("sale_sk").alias("lo"), F.max("sale_sk").alias("hi"),
                                        F.count("*").alias("c"))
    assert tied_span.where((F.col("lo") != F.col("r")) | (F.col("hi") != F.col("r") + F.col("c") - 1)).count() == 0
