"""Estimates stay within their stated error; clusters, segments and forecasts are well formed."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom import runs
from stockroom.sources.tables import read_feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_estimates_within_five_percent(spark, folder):
    feed = read_feed(spark, folder)
    exact = feed.groupBy(F.col("customer_country").alias("country")).agg(
        F.count_distinct("sale_customer_id").alias("n"))
    est = runs.approx_customers_by_country(spark, folder)
    joined = est.join(exact, est["country"].eqNullSafe(exact["country"]), "full").collect()
    assert all(r["n"] is not None and r["est_customers"] is not None for r in joined)
    for r in joined:
        assert abs(r["est_customers"] - r["n"]) <= 0.05 * r["n"]
    monthly = runs.approx_monthly_active_customers(spark, folder).join(
        feed.where(F.col("sale_date").isNotNull()).groupBy(F.year("sale_date").alias("year"),
                                                          F.month("sale_date").alias("month"))
        .agg(F.count_distinct("sale_customer_id").alias("n")), ["year", "month"], "full").collect()
    assert all(abs(r["est_customers"] - r["n"]) <= 0.05 * r["n"] for r in monthly)


def test_heavy_hitters_respect_thresholds(spark, folder):
    frame = pq.read_table(os.path.join(folder, "sale_feed.parquet"),
                          columns=["sale_product_id", "sale_quantity"]).to_pandas().dropna()
    total = frame.sale_quantity.sum()
    units = frame.groupby("sale_product_id").sale_quantity.sum()
    got = {r["product_id"]: r["est_units"] for r in runs.approx_top_products(spark, folder).collect()}
    assert set(units[units >= 0.01 * total].index) <= set(got)
    assert all(units[p] >= 0.009 * total and abs(units[p] - e) <= 0.001 * total for p, e in got.items())


def test_median_rank_error(spark, folder):
    frame = pq.read_table(os.path.join(folder, "sale_feed.parquet"),
                          columns=["store_name", "sale_total_price"]).to_pandas().dropna()
    got = {r["store_name"]: r["median_total_price"] for r in runs.approx_median_check_by_store(spark, folder).collect()}
    assert set(got) == set(frame.store_name.unique())
    for store, values in frame.groupby("store_name").sale_total_price:
        ordered = sorted(values)
        n = len(ordered)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got[store]]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for node, email in pairs:
        find(node)
        if email is not None:
            key = email.strip().lower()
            if key:
                if key in by_email:
                    a, b = find(node), find(by_email[key])
                    parent[max(a, b)] = min(a, b)
                else:
                    by_email[key] = node
    return {n: find(n) for n in parent}


def test_identity_clusters_match_union_find(spark, folder):
    frame = pq.read_table(os.path.join(folder, "sale_feed.parquet"),
                          columns=["sale_customer_id", "customer_email"]).to_pandas()
    frame = frame[frame.sale_customer_id.notna()]
    roots = _components((int(a), None if b is None or b != b else b) for a, b in frame.itertuples(index=False))
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    expected = {n: (min(members[r]), len(members[r])) for n, r in roots.items()}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in runs.customer_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_segments_cover_each_buying_customer_once(spark, medium):
    seg = runs.customer_segments(spark, medium)
    rfm = runs.customer_rfm(spark, medium)
    assert seg.count() == rfm.count() == seg.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} == {1, 2, 3, 4}


def test_forecast_has_twelve_months_per_category(spark, medium):
    out = runs.monthly_revenue_forecast(spark, medium)
    cats = runs.revenue_by_category(spark, medium).count()
    assert out.count() == 12 * cats
    assert out.where(F.col("forecast_revenue") < 0).count() == 0
    assert out.select("year").distinct().count() == 1


def _series(spark, value):
    # Made-up monthly revenue for the test: two categories over four full years.
    rows = [(c, y, m, float(value(c, y * 12 + m - 1, m))) for c in ("a", "b") for y in range(2019, 2023)
            for m in range(1, 13)]
    df = spark.createDataFrame(rows, "category string, year int, month int, revenue double")
    return df.withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
