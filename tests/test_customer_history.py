"""Sales with the customer attributes of their day, against a direct search through all versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom import runs
from stockroom.sources.tables import read_feed

from .compare import assert_same_rows


def test_equals_a_direct_search(spark, medium):
    history = [r for r in runs.customer_history_dimension(spark, medium).collect() if r.customer_id is not None and (r.valid_from or r.valid_to or r.is_current)]
    versions = {}
    for r in history:
        versions.setdefault(r.customer_id, []).append(r)
    feed = read_feed(spark, medium).select("sale_date", "sale_customer_id", "sale_product_id", "store_name", "sale_quantity", "sale_total_price").collect()
    wanted, moved = [], 0
    for row in feed:
        held = [v for v in versions.get(row.sale_customer_id, ()) if row.sale_date and (v.valid_from is None or v.valid_from <= row.sale_date) and (v.valid_to is None or v.valid_to > row.sale_date)]
        assert len(held) == (row.sale_date is not None and row.sale_customer_id is not None)
        moved += bool(held) and len(versions[row.sale_customer_id]) > 1
        wanted.append((*row, *((held[0].customer_sk, held[0].email, held[0].country) if held else (None,) * 3)))
    found = runs.sales_with_customer_history(spark, medium)
    assert found.columns == ["sale_date", "customer_id", "product_id", "store_name", "quantity", "total_price", "customer_sk", "email", "country"]
    assert_same_rows(found.collect(), wanted)
    assert moved > 100 and found.where(F.col("customer_sk").isNotNull()).count() > 1000
