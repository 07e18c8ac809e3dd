"""Load jobs: the write gate, reruns, stored-star reports, dimension merges and staging."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom import runs
from stockroom.plans import dimensions, pipelines, reports, staging
from stockroom.plans.dimensions_sql import DIMENSIONS_SQL
from stockroom.plans.star import FACT_KEYS, natural_star, read_star
from stockroom.sources.sinks import current_version, replace_tables
from stockroom.sources.tables import read_feed, read_table

from .compare import assert_same_rows, check_against_sql


def _clean_feed(spark, folder):
    """The feed without rows whose names or dates the models require; such a feed passes every check."""
    feed = read_feed(spark, folder)
    required = ["customer_first_name", "customer_last_name", "seller_first_name", "seller_last_name",
                "product_name", *FACT_KEYS]
    return feed.dropna(subset=required)


def test_load_star_refuses_to_write_on_violations(spark, small, scratch):
    target = os.path.join(scratch, "star-refused")
    with pytest.raises(pipelines.ConstraintViolation) as err:
        pipelines.load_star(read_feed(spark, small), target)
    counts = {r["table_name"]: r for r in err.value.summary.collect()}
    assert counts["star_store"]["null_violations"] == 1
    assert not os.path.exists(target)


def test_load_star_writes_and_rerun_is_identical(spark, small, scratch):
    target = os.path.join(scratch, "star-clean")
    feed = _clean_feed(spark, small)
    first = pipelines.load_star(feed, target).collect()
    assert all(r["null_violations"] == r["unique_violations"] == r["orphan_violations"] == 0 for r in first)
    before = {t: spark.read.parquet(f"{current_version(spark, target)}/{t}").collect() for t in ("star_customer", "star_sales")}
    pipelines.load_star(feed, target)
    for t, rows in before.items():
        assert_same_rows(spark.read.parquet(f"{current_version(spark, target)}/{t}").collect(), rows)
    assert {r["table_name"]: r["row_count"] for r in first}["star_sales"] == feed.count()


def test_load_snowflake_writes_clean_feed(spark, small, scratch):
    target = os.path.join(scratch, "snow-clean")
    feed = _clean_feed(spark, small).dropna(subset=["store_name", "supplier_name", "product_name"])
    summary = pipelines.load_snowflake(feed, target).collect()
    assert all(r["null_violations"] == 0 and r["orphan_violations"] == 0 for r in summary)
    rows = {r["table_name"]: r["row_count"] for r in summary}
    assert spark.read.parquet(f"{current_version(spark, target)}/snowflake_sales").count() == rows["snowflake_sales"]


def test_reports_from_stored_star_equal_reports_from_feed(spark, small, scratch):
    star_dir = os.path.join(scratch, "star-for-reports")
    feed = read_feed(spark, small)
    pipelines.store_star(feed, star_dir)
    summary = {r["report_name"]: r["row_count"]
               for r in pipelines.publish_reports(spark, star_dir, os.path.join(scratch, "reports")).collect()}
    assert len(summary) == 20
    stored, direct = read_star(spark, star_dir), natural_star(feed)
    for name, report in reports.REPORTS.items():
        expected = report(direct).collect()
        assert summary[name] == len(expected)
        assert_same_rows(report(stored).collect(), expected)


@pytest.mark.parametrize("name", sorted(DIMENSIONS_SQL))
def test_dimension_merge_matches_sql(spark, medium, name):
    check_against_sql(getattr(runs, name)(spark, medium), DIMENSIONS_SQL[name], medium)


def test_dimension_merge_is_idempotent(spark, small):
    feed = read_feed(spark, small)
    once = dimensions.merge_customer_dimension(read_table(spark, small, "prior_customers"), feed).cache()
    twice = dimensions.merge_customer_dimension(once, feed)
    assert_same_rows(twice.collect(), once.collect())


def test_staged_feed_reads_back_as_feed(spark, small, scratch):
    path = os.path.join(scratch, "staged")
    feed = read_feed(spark, small)
    counts = staging.stage_feed_parquet(feed.orderBy(F.hash("id", "sale_date")), path).collect()
    files = staging.read_staged(spark, path).inputFiles()
    assert len(files) <= 2 * len(counts)
    assert sum(r["row_count"] for r in counts) == feed.count()
    assert any(r["sale_year"] is None for r in counts)
    assert_same_rows(staging.read_staged(spark, path).collect(), feed.collect())
    staging.stage_feed(feed.where(F.year("sale_date") == 2020), path)
    assert_same_rows(staging.read_staged(spark, path).collect(), feed.collect())


def test_stored_tables_are_queryable_with_sql(spark, small, scratch):
    from stockroom.sources.catalog import register_reports, register_star

    star_dir = os.path.join(scratch, "star-for-sql")
    report_dir = os.path.join(scratch, "reports-for-sql")
    feed = read_feed(spark, small)
    pipelines.store_star(feed, star_dir)
    pipelines.publish_reports(spark, star_dir, report_dir)
    assert len(register_star(spark, star_dir)) == 7
    assert len(register_reports(spark, report_dir, prefix="r_")) == 20
    total = spark.sql("SELECT sum(total_price) FROM star_sales").first()[0]
    assert spark.sql("SELECT sum(revenue) FROM r_yearly_trends").first()[0] == total
    top = spark.sql("SELECT p.product_id FROM star_sales s JOIN star_product p USING (product_sk) "
                    "GROUP BY p.product_id ORDER BY sum(s.quantity) DESC, p.product_id LIMIT 1").first()[0]
    assert spark.sql("SELECT product_id FROM r_top10_products ORDER BY total_quantity DESC, product_id "
                     "LIMIT 1").first()[0] == top


def test_a_stopped_replacement_leaves_the_old_tables(spark, scratch):
    target = os.path.join(scratch, "replaced")
    old, new = spark.range(3), spark.range(5)
    replace_tables({"a": old, "b": old}, target)
    broken = new.selectExpr("id", "raise_error('stopped for the test') AS x")
    with pytest.raises(Exception):
        replace_tables({"a": new, "b": broken}, target)
    assert [spark.read.parquet(f"{current_version(spark, target)}/{t}").count() for t in "ab"] == [3, 3]
    replace_tables({"a": new, "b": new}, target)
    assert [spark.read.parquet(f"{current_version(spark, target)}/{t}").count() for t in "ab"] == [5, 5]


def test_customer_history_continues_known_customers(spark):
    """Made-up customers: one who moved, one unchanged, one known twice, one without an id, two new ones."""
    day = dt.date
    prior = spark.createDataFrame([
        (1, 10, "Ann", "A", 30, "a@old", "FR", "1"), (2, 20, "Bob", "B", 40, "b@x", None, "2"),
        (3, 30, "Cy", "C", 50, "c@1", "DE", "3"), (5, 30, "Cy", "C", 50, "c@2", "DE", "3"), (4, None, "No", "Id", 1, "n", "IT", "4"),
    ], "customer_sk long, customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string")
    sales = [(10, day(2021, 1, 1), "Anna", "a@old", "FR"), (10, day(2021, 3, 1), "Anna", "a@new", "FR"),
             (10, day(2021, 3, 1), "Anna", "a@new", "GB"), (20, day(2021, 1, 5), "Rob", "b@x", None), (30, None, "Cy", "c@9", "DE"),
             (40, day(2021, 2, 1), "Di", "d@1", "US"), (40, day(2021, 4, 1), "Dee", "d@2", "US"), (50, None, "Ed", "e@1", "PL"),
             (None, day(2021, 1, 1), "Nobody", "x", "X")]
    feed = spark.createDataFrame(
        [(i, d, n, "L", 9, e, c, "0") for i, d, n, e, c in sales],
        "sale_customer_id long, sale_date date, customer_first_name string, customer_last_name string, customer_age int, "
        "customer_email string, customer_country string, customer_postal_code string")
    got = dimensions.customer_history(prior, feed).select(
        "customer_sk", "customer_id", "first_name", "email", "country", "valid_from", "valid_to", "is_current").orderBy("customer_sk").collect()
    assert [tuple(r) for r in got] == [
        (1, 10, "Ann", "a@old", "FR", None, day(2021, 3, 1), False),
        (2, 20, "Bob", "b@x", None, None, None, True),
        (3, 30, "Cy", "c@1", "DE", None, None, False),
        (4, None, "No", "n", "IT", None, None, True),
        (5, 30, "Cy", "c@2", "DE", None, None, True),
        (6, 10, "Ann", "a@new", "FR", day(2021, 3, 1), day(2021, 3, 1), False),
        (7, 10, "Ann", "a@new", "GB", day(2021, 3, 1), None, True),
        (8, 40, "Di", "d@1", "US", day(2021, 2, 1), day(2021, 4, 1), False),
        (9, 40, "Di", "d@2", "US", day(2021, 4, 1), None, True),
        (10, 50, "Ed", "e@1", "PL", None, None, True),
    ]


def test_customer_history_is_the_same_after_a_second_run(spark, small):
    once = runs.customer_history_dimension(spark, small).collect()
    assert_same_rows(runs.customer_history_dimension(spark, small).collect(), once)
    assert len({r["customer_sk"] for r in once}) == len(once)
