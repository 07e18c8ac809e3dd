"""The growing star: deliveries add members and facts once, also after a stop between any two writes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stockroom.plans import ingest, star, star_growth
from stockroom.sources import table_sets
from stockroom.sources.tables import read_feed, read_records

from .compare import assert_same_rows


def tables(spark, target):
    return {n: [tuple(r) for r in df.collect()] for n, df in table_sets.read_tables(spark, target, star_growth.STORED).items()}


@pytest.fixture(scope="module")
def feed(spark, small):
    return read_feed(spark, small)


@pytest.fixture(scope="module")
def records(spark, medium):
    return read_records(spark, medium)


@pytest.fixture(scope="module")
def loaded(spark, feed, records, scratch):
    """The star before and after the delivered files."""
    target = tempfile.mkdtemp(prefix="star-", dir=scratch)
    star_growth.start_star(feed, records, target)
    before = tables(spark, target)
    assert star_growth.add_deliveries(records, target) == records.select("file_name").distinct().count()
    return target, before, tables(spark, target)


def test_known_rows_stay_and_keys_continue(loaded):
    _, before, after = loaded
    for name in star.STAR_TABLES:
        assert set(before[name]) <= set(after[name])
        assert sorted(r[0] for r in after[name]) == list(range(1, len(after[name]) + 1))
        assert max(r[0] for r in before[name]) == len(before[name])


def test_new_members_have_the_attributes_of_their_earliest_new_sale(spark, records, loaded):
    _, before, after = loaded
    sales = ingest.csv_feed_ingest(records)
    wanted = {r.customer_id: tuple(r)[1:] for r in star.star_customer(sales).drop("customer_sk").collect() if r.customer_id is not None}
    known = {r[1] for r in before["star_customer"]}
    added = [r for r in after["star_customer"] if r[1] not in known]
    assert {r[1]: r[2:] for r in added} == {k: v for k, v in wanted.items() if k not in known}
    assert [r[1] for r in sorted(added)] == sorted(r[1] for r in added)
    suppliers = {r[0]: r[1] for r in after["star_supplier"]}
    named = {r.product_id: r.supplier_name for r in star.winners(sales, star.STAR_PRODUCT).collect()}
    product = {c: i for i, c in enumerate(star.STAR_PRODUCT.columns)}
    new = set(after["star_product"]) - set(before["star_product"])
    assert new and all(suppliers.get(r[product["supplier_id"]]) == named[r[product["product_id"]]] for r in new)


def test_facts_are_those_of_both_sources(spark, feed, records, loaded):
    target, _, after = loaded
    view = star.stored_star(table_sets.read_tables(spark, target, star.STAR_TABLES))
    back = view.sales.join(view.customer.select("customer_key", "customer_id"), "customer_key").join(
        view.product.select("product_key", "product_id"), "product_key").join(view.date.select("date_key", "sale_date"), "date_key").join(
        view.store.select("store_key", "name"), "store_key").select("sale_date", "customer_id", "product_id", "name", "quantity", "total_price", "price")
    wanted = star.fact_rows(feed).unionByName(star.fact_rows(ingest.csv_feed_ingest(records))).drop("sale_seller_id")
    assert_same_rows(back.collect(), wanted.collect())
    assert len(after["quarantine"]) == ingest.csv_feed_quarantine(records).count()


def test_a_rerun_changes_nothing(spark, records, loaded):
    target, _, after = loaded
    assert star_growth.add_deliveries(records, target) == 0
    assert tables(spark, target) == after


@pytest.mark.parametrize("stop", ["star_supplier", "star_sales", "loaded_files", "log"])
def test_a_stop_loses_and_repeats_nothing(spark, feed, records, loaded, scratch, monkeypatch, stop):
    from pyspark.sql import DataFrameWriter

    target = tempfile.mkdtemp(prefix="star-", dir=scratch)
    star_growth.start_star(feed, records, target)
    write = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path.endswith(f"/{stop}"):
            raise RuntimeError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(RuntimeError):
        star_growth.add_deliveries(records, target)
    monkeypatch.undo()
    star_growth.add_deliveries(records, target)
    for name, rows in tables(spark, target).items():
        assert_same_rows(rows, loaded[2][name])


def test_files_delivered_in_turn_give_the_same_sales(spark, feed, records, loaded, scratch):
    target = tempfile.mkdtemp(prefix="star-", dir=scratch)
    star_growth.start_star(feed, records, target)
    first = records.agg(F.min("file_name")).first()[0]
    assert star_growth.add_deliveries(records.where(F.col("file_name") == first), target) == 1
    star_growth.add_deliveries(records, target)
    measures = lambda rows: sorted(str(r[7:]) for r in rows)
    assert measures(tables(spark, target)["star_sales"]) == measures(loaded[2]["star_sales"])
