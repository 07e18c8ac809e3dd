"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stockroom import runs
from stockroom.plans.star import winners
from stockroom.schemas import STAR_CUSTOMER
from stockroom.sources.tables import read_feed


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


FEED_JOBS = ["top10_products", "revenue_by_category", "monthly_trends", "top5_suppliers", "customer_rfm",
             "first_purchase_cohorts", "category_revenue_rollup", "seller_performance", "feed_column_profile",
             "natural_key_conflicts", "customer_attribute_history", "snowflake_fanout_audit",
             "star_snowflake_reconcile", "csv_feed_ingest", "file_load_audit", "approx_median_check_by_store",
             "pet_type_category_revenue", "product_supplier_revenue_split"]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, small, name):
    text = plan_text(getattr(runs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["top10_products", "top_products_per_category"])
def test_first_rows_per_key_are_limited_before_the_shuffle(spark, small, name):
    text = plan_text(getattr(runs, name)(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dimension_winners_are_limited_before_the_shuffle(spark, small):
    text = plan_text(winners(read_feed(spark, small), STAR_CUSTOMER))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["top10_products", "top10_customers", "top5_stores", "highest_rated_products"])
def test_top_k_without_full_sort(spark, small, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(runs, name)(spark, small))


@pytest.mark.parametrize("name", ["top10_products", "monthly_trends", "avg_check_by_store", "yearly_trends"])
def test_scans_read_only_needed_columns_and_push_filters(spark, small, name):
    text = plan_text(getattr(runs, name)(spark, small))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    assert schemas and all(s.count(":") < 20 for s in schemas)
    # The best products are known before the dimension is built, so their ids are the filter.
    pushed = r"PushedFilters: \[.*In\(sale_product_id, " if name == "top10_products" else r"PushedFilters: \[IsNotNull"
    assert re.search(pushed, text)


@pytest.mark.parametrize("name", ["customer_attribute_history", "top_products_per_category"])
def test_windows_over_sales_are_partitioned(spark, small, name):
    text = plan_text(getattr(runs, name)(spark, small))
    for spec in re.findall(r"windowspecdefinition\(([^,]+),", text):
        assert not spec.strip().startswith(("specifiedwindowframe", "ASC", "DESC")), spec


def test_aggregates_are_partial_before_exchange(spark, small):
    text = plan_text(runs.revenue_by_category(spark, small))
    assert "partial_sum" in text


@pytest.mark.parametrize("name", ["csv_feed_ingest", "csv_feed_quarantine", "late_record_report"])
def test_csv_parser_runs_once_per_record(spark, small, name):
    from stockroom.plans import ingest
    from stockroom.sources.tables import read_records

    assert plan_text(getattr(ingest, name)(read_records(spark, small))).count("from_csv(") == 1


def test_check_per_customer_scans_the_feed_once(spark, small):
    assert plan_text(runs.avg_check_by_customer(spark, small)).count("ReadSchema") == 1
