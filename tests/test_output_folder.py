"""Jobs that store tables also run on a cluster that only has its warehouse folder set."""

from __future__ import annotations

import pytest

from stockroom import runs

JOBS = [
    "append_ingested_feed",
    "csv_feed_ingest",
    "customer_dimension_upsert",
    "customer_history_dimension",
    "feed_stream_ingest",
    "incremental_file_load",
    "load_snowflake",
    "load_star",
    "publish_reports",
    "product_dimension_upsert",
    "stage_feed_parquet",
    "star_delivery_load",
    "streaming_monthly_revenue",
    "streaming_store_daily_revenue_watermarked",
]


@pytest.mark.parametrize("job", JOBS)
def test_cluster_stores_tables_in_its_warehouse(spark, small, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert getattr(runs, job)(spark, small).count() > 0
    assert runs.output_root(spark, small).startswith(spark.conf.get("spark.sql.warehouse.dir"))
