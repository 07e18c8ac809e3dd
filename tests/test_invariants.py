"""Invariants: results do not depend on input partitioning, and revenue is conserved."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.plans import reports as R
from stockroom.plans import star as S
from stockroom.plans.star import FACT_KEYS
from stockroom.sources.tables import read_feed

from .compare import assert_same_rows


def test_fact_does_not_depend_on_partitioning(spark, small):
    feed = read_feed(spark, small)
    one = S.build_star(feed.coalesce(1))["star_sales"].drop("sale_sk").collect()
    many = S.build_star(feed.repartition(11))["star_sales"].drop("sale_sk").collect()
    assert_same_rows(many, one)


def test_revenue_is_conserved_without_null_keys(spark, medium):
    feed = read_feed(spark, medium).dropna(subset=list(FACT_KEYS))
    total = feed.agg(F.sum("sale_total_price")).first()[0]
    fact = S.build_star(feed)["star_sales"]
    assert fact.count() == feed.count()
    assert fact.agg(F.sum("total_price")).first()[0] == total
    star = S.natural_star(feed)
    for report, column in ((R.revenue_by_category, "total_revenue"), (R.monthly_trends, "revenue"),
                           (R.yearly_trends, "revenue"), (R.sales_by_city_country, "revenue")):
        assert report(star).agg(F.sum(column)).first()[0] == total
    # Every product links to a supplier here, so the supplier countries cover all revenue too.
    assert R.sales_by_supplier_country(star).agg(F.sum("revenue")).first()[0] == total


def test_star_is_the_same_with_or_without_the_feed_cache(spark, small):
    feed = read_feed(spark, small)
    cached = S.build_star(feed, read_once=True)
    scanned = S.build_star(feed, read_once=False)
    for name in ("star_customer", "star_product", "star_date"):
        assert_same_rows(scanned[name].collect(), cached[name].collect())
    assert_same_rows(scanned["star_sales"].drop("sale_sk").collect(), cached["star_sales"].drop("sale_sk").collect())
