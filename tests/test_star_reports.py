"""Star-based reports match their expected-result SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from stockroom import runs
from stockroom.plans.star_sql import STAR_SQL

from .compare import check_against_sql

REPORT_NAMES = [n for n in STAR_SQL if not n.startswith("star_")]


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_sql(spark, medium, name):
    df = getattr(runs, name)(spark, medium)
    check_against_sql(df, STAR_SQL[name], medium)


@pytest.mark.parametrize("name, column", [
    ("revenue_by_category", "total_revenue"),
    ("customers_by_country", "num_customers"),
    ("sales_by_city_country", "revenue"),
    ("sales_by_supplier_country", "revenue"),
])
def test_report_lists_largest_first(spark, small, name, column):
    values = [r[column] for r in getattr(runs, name)(spark, small).collect()]
    known = [v for v in values if v is not None]
    assert len(set(known)) > 1
    assert values == sorted(known, reverse=True) + [None] * (len(values) - len(known))
