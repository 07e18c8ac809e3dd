"""Snowflake tables match their expected-result SQL; the fact and its audits match a lookup of every feed row."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from stockroom import runs
from stockroom.plans.snowflake_sql import SNOWFLAKE_SQL
from stockroom.sources.tables import read_feed

from .compare import assert_same_rows, check_against_sql

# By table: the columns that a feed row is looked up by, with the feed's prefix.
LOOKUPS = {
    "customer": ("customer", ("first_name", "last_name", "email")),
    "seller": ("seller", ("first_name", "last_name", "email")),
    "product": ("product", ("name", "brand", "category", "material", "weight", "color", "size")),
    "store": ("store", ("name", "email")),
}


@pytest.mark.parametrize("name", ["snowflake_supplier", "snowflake_customer", "snowflake_seller",
                                  "snowflake_store", "snowflake_product"])
def test_matches_sql(spark, medium, name):
    check_against_sql(getattr(runs, name)(spark, medium), SNOWFLAKE_SQL[name], medium)


@pytest.fixture(scope="module")
def matches(spark, small):
    """Each feed row with the ids of all members it meets; a NULL meets none."""
    known = {}
    for table, (_, columns) in LOOKUPS.items():
        known[table] = defaultdict(list)
        for row in getattr(runs, f"snowflake_{table}")(spark, small).collect():
            known[table][tuple(row[c] for c in columns)].append(row[f"{table}_id"])
    out = []
    for row in read_feed(spark, small).collect():
        keys = {table: tuple(row[f"{prefix}_{c}"] for c in columns) for table, (prefix, columns) in LOOKUPS.items()}
        out.append((row, list(product(*([] if None in key else known[table][key] for table, key in keys.items())))))
    return out


def test_sales_are_every_match_of_every_row(spark, small, matches):
    fact = runs.snowflake_sales(spark, small).cache()
    columns = ["sale_date", "customer_id", "seller_id", "product_id", "store_id", "quantity", "total_price"]
    wanted = [(row.sale_date, *ids, row.sale_quantity, row.sale_total_price) for row, found in matches for ids in found]
    assert_same_rows(fact.select(columns).collect(), wanted)
    assert tuple(fact.agg(F.min("sale_id"), F.max("sale_id"), F.count_distinct("sale_id")).first()) == (1, len(wanted), len(wanted))


def test_audits_count_the_matches(spark, small, matches):
    audit = runs.snowflake_fanout_audit(spark, small).first()
    sizes = [len(found) for _, found in matches]
    revenue = sum((row.sale_total_price or 0) * len(found) for row, found in matches)
    assert (audit.feed_rows, audit.fact_rows, audit.lost_rows) == (len(sizes), sum(sizes), sizes.count(0))
    assert (audit.multiplied_rows, audit.added_rows) == (sum(n > 1 for n in sizes), sum(n - 1 for n in sizes if n))
    assert (audit.feed_revenue, audit.fact_revenue) == (sum(row.sale_total_price or 0 for row, _ in matches), revenue)
    years, star = Counter(), Counter()
    for row, found in matches:
        years[row.sale_date and row.sale_date.year] += len(found)
        if None not in (row.sale_date, row.sale_customer_id, row.sale_seller_id, row.sale_product_id, row.store_name, row.supplier_name):
            star[row.sale_date.year] += 1
    found = {r.year: (r.star_rows, r.snowflake_rows) for r in runs.star_snowflake_reconcile(spark, small).collect()}
    assert found == {y: (star[y], years[y]) for y in years | star if star[y] or years[y]}
