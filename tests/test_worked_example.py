"""A six-row feed whose star, snowflake and report results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.plans import reports as R
from stockroom.plans import star as S
from stockroom.schemas import FEED_SCHEMA

D = Decimal

# Made-up sales for the test; columns not listed hold one constant value.
COLUMNS = ("id", "sale_date", "sale_customer_id", "customer_email", "customer_country", "sale_product_id",
           "product_name", "product_rating", "product_reviews", "product_price", "store_name", "supplier_name",
           "sale_quantity", "sale_total_price")
ROWS = [
    (1, dt.date(2021, 1, 3), 1, "a@example.com", "FR", 1, "Bowl", D("4.0"), 10, D("10.00"), "North", "Acme", 2, D("20.00")),
    (2, dt.date(2021, 1, 10), 2, "b@example.com", "DE", 2, "Leash", D("2.0"), 30, D("5.00"), "North", "Bolt", 1, D("5.00")),
    (3, dt.date(2021, 2, 1), 1, "a@example.com", "ES", 1, "Bowl", D("4.0"), 10, D("12.00"), "South", "Acme", 3, D("36.00")),
    (4, dt.date(2023, 1, 15), 2, "b@example.com", "DE", 1, "Bowl", D("4.0"), 10, D("10.00"), "South", "Bolt", 5, D("50.00")),
    (5, dt.date(2023, 1, 20), 3, None, "FR", 3, "Cage", None, 0, D("25.00"), "North", "Bolt", 1, D("25.00")),
    (6, dt.date(2023, 2, 5), 2, "b@example.com", "DE", 2, "Leash", D("2.0"), 30, D("5.00"), "South", "Bolt", None, D("9.00")),
]


def _constant(field):
    name = type(field.dataType).__name__
    if name == "DecimalType":
        return D("1.00") if field.dataType.scale == 2 else D("1.0")
    return {"StringType": "x", "IntegerType": 1, "LongType": 1, "DateType": dt.date(2020, 1, 1)}[name]


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    for values in ROWS:
        given = dict(zip(COLUMNS, values))
        rows.append(tuple(given[f.name] if f.name in given else _constant(f) for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def star(feed):
    return S.natural_star(feed)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_star_dimensions(feed):
    customers = {r["customer_id"]: r for r in S.star_customer(feed).collect()}
    assert len(customers) == 3 and customers[1]["country"] == "FR"
    products = {r["product_id"]: r for r in S.star_product(feed).collect()}
    assert len(products) == 3 and products[1]["price"] == D("10.00")
    supplier = {r["supplier_sk"]: r["name"] for r in S.star_supplier(feed).collect()}
    assert supplier[products[1]["supplier_id"]] == "Acme"
    assert S.star_store(feed).count() == 2 and S.star_supplier(feed).count() == 2
    dates = {r["sale_date"]: r for r in S.star_date(feed).collect()}
    assert len(dates) == 6 and dates[dt.date(2021, 1, 3)]["weekday"] == 1
    sales = S.build_star(feed)["star_sales"]
    assert sales.count() == 6
    assert sum(r["total_price"] for r in sales.collect()) == D("145.00")


def test_reports(star):
    assert _rows(R.top10_products(star), "product_id", "total_quantity", "total_revenue") == [
        (1, 10, D("106.00")), (2, 1, D("14.00")), (3, 1, D("25.00"))]
    assert [r["product_id"] for r in R.top10_products(star).collect()] == [1, 2, 3]
    assert _rows(R.revenue_by_category(star), "total_revenue") == [(D("145.00"),)]
    assert _rows(R.product_ratings(star), "product_id", "rating", "reviews") == [
        (1, D("4.0"), 10), (2, D("2.0"), 30), (3, None, 0)]
    assert [tuple(r) for r in R.top10_customers(star).select("customer_id", "total_spent").collect()] == [
        (2, D("64.00")), (1, D("56.00")), (3, D("25.00"))]
    assert _rows(R.customers_by_country(star), "country", "num_customers") == [("DE", 1), ("FR", 2)]
    assert _rows(R.avg_check_by_customer(star), "customer_id", "avg_check") == [(1, 28.0), (2, 32.0), (3, 25.0)]
    assert [tuple(r) for r in R.monthly_trends(star).collect()] == [
        (2021, 1, D("25.00"), 3), (2021, 2, D("36.00"), 3), (2023, 1, D("75.00"), 6), (2023, 2, D("9.00"), None)]
    assert [tuple(r) for r in R.yearly_trends(star).collect()] == [(2021, D("61.00"), 6), (2023, D("84.00"), 6)]
    assert [(r["prev_year_revenue"], r["diff_change"]) for r in R.yoy_trends_by_month(star).collect()] == [
        (D("0.00"), 0.0), (D("0.00"), 0.0), (D("25.00"), 2.0), (D("36.00"), -0.75)]
    sizes = [r["avg_order_size"] for r in R.avg_order_size_by_month(star).orderBy("year", "month").collect()]
    assert sizes[1:] == [12.0, 12.5, None] and abs(sizes[0] - 25 / 3) < 1e-12
    assert [tuple(r) for r in R.top5_stores(star).select("name", "revenue").collect()] == [
        ("South", D("95.00")), ("North", D("50.00"))]
    assert _rows(R.sales_by_city_country(star), "revenue", "quantity") == [(D("145.00"), 12)]
    checks = dict(_rows(R.avg_check_by_store(star), "name", "avg_check"))
    assert abs(checks["North"] - 50 / 3) < 1e-12 and checks["South"] == 47.5
    assert [tuple(r) for r in R.top5_suppliers(star).select("name", "revenue").collect()] == [
        ("Acme", D("106.00")), ("Bolt", D("39.00"))]
    prices = dict(_rows(R.avg_price_by_supplier(star), "name", "avg_price"))
    assert prices["Acme"] == 10.0 and abs(prices["Bolt"] - 35 / 3) < 1e-12
    assert _rows(R.sales_by_supplier_country(star), "revenue", "quantity") == [(D("145.00"), 12)]
    assert [r["product_id"] for r in R.highest_rated_products(star).collect()] == [1, 2, 3]
    assert [r["product_id"] for r in R.lowest_rated_products(star).collect()] == [3, 2, 1]
    assert [r["product_id"] for r in R.top_reviewed_products(star).collect()] == [2, 1, 3]
    assert abs(R.rating_sales_correlation(star).first()[0] - 0.8660254037844386) < 1e-9


def test_correlation_is_null_when_undefined(spark, feed):
    one = S.natural_star(feed.where("sale_product_id = 1"))
    assert R.rating_sales_correlation(one).first()[0] is None
    empty = S.natural_star(feed.where("sale_product_id = 99"))
    assert R.rating_sales_correlation(empty).collect()[0][0] is None
