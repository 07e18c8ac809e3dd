"""Streams load each first delivery exactly once, also across a failure and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom.plans import ingest
from stockroom.sources.tables import read_records
from stockroom.streaming import feed_ingest as SI
from stockroom.streaming import store_daily as SD

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def landing(medium, scratch):
    """One Parquet file per delivery, with modification times in arrival order."""
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    table = pq.read_table(os.path.join(medium, "feed_records.parquet"))
    frame = table.to_pandas()
    deliveries = frame[["file_name", "arrived_at"]].drop_duplicates().sort_values("arrived_at")
    for i, (name, at) in enumerate(deliveries.itertuples(index=False)):
        part = frame[(frame.file_name == name) & (frame.arrived_at == at)]
        path = os.path.join(folder, f"delivery-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))
    return folder, len(deliveries)


class FailOnce(SI.DeliverySink):
    """Fails batch 1 once, after its feed rows are written and before its ledger rows."""

    failed = False

    def _write(self, df, name, batch_id):
        if name == "ledger" and batch_id == 1 and not FailOnce.failed:
            FailOnce.failed = True
            raise RuntimeError("stopped for the test")
        super()._write(df, name, batch_id)


def test_restart_after_failure_loads_each_record_once(spark, medium, landing, scratch):
    folder, deliveries = landing
    assert deliveries >= 3
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    records = SI.read_landing(spark, folder, files_per_batch=1)
    with pytest.raises(Exception):
        SI.start_ingest(records, FailOnce(f"{root}/tables"), f"{root}/ck", available_now=True).awaitTermination()
    sink = SI.DeliverySink(f"{root}/tables", {"monthly": SI.monthly_totals})
    SI.start_ingest(SI.read_landing(spark, folder, files_per_batch=1), sink, f"{root}/ck",
                    available_now=True).awaitTermination()
    expected = ingest.csv_feed_ingest(read_records(spark, medium))
    assert_same_rows(sink.feed(spark).collect(), expected.collect())
    assert_same_rows(sink.quarantine(spark).collect(), ingest.csv_feed_quarantine(read_records(spark, medium)).collect())
    assert sink.loaded_files(spark).count() == sink.loaded_files(spark).select("file_name").distinct().count()


def test_monthly_stream_matches_batch_totals(spark, medium, landing, scratch):
    folder, _ = landing
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    sink = SI.DeliverySink(f"{root}/tables", {"monthly": SI.monthly_totals})
    query = SI.start_ingest(SI.read_landing(spark, folder, files_per_batch=2), sink, f"{root}/ck")
    query.processAllAvailable()
    query.stop()
    good = ingest.csv_feed_ingest(read_records(spark, medium)).where(F.col("sale_date").isNotNull())
    expected = good.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("sale_total_price").cast("decimal(20,2)"), F.sum("sale_quantity").cast("long"), F.count(F.lit(1)))
    assert_same_rows(SI.monthly_revenue(spark, sink).collect(), expected.collect())


def test_watermark_drops_late_days_and_counts_each_record_once(spark, medium, landing, scratch):
    folder, _ = landing
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    SD.start_store_daily(SI.read_landing(spark, folder, files_per_batch=1), f"{root}/out", f"{root}/ck",
                         lateness_days=14, available_now=True).awaitTermination()
    out = spark.read.parquet(f"{root}/out")
    good = ingest.csv_feed_ingest(read_records(spark, medium)).where(
        F.col("store_name").isNotNull() & F.col("sale_date").isNotNull())
    exact = good.groupBy("store_name", F.col("sale_date").alias("sale_day")).agg(F.count(F.lit(1)).alias("n"))
    joined = out.join(exact, ["store_name", "sale_day"])
    # An emitted day never counts more records than the batch load holds for it.
    assert joined.count() == out.count()
    assert joined.where(F.col("records") > F.col("n")).count() == 0
    assert out.groupBy("store_name", "sale_day").count().where("count > 1").count() == 0


def test_records_for_closed_days_are_dropped(spark, scratch):
    import datetime as dt

    from .test_ingest import HEADER, _record

    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)

    def deliver(i, name, sale_dates):
        # Made-up deliveries for the test: one file per batch, all sold at store "S".
        at = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)
        rows = [(name, 0, at, HEADER)] + [
            (name, n + 1, at, _record(sale_date=d, store_name="S", sale_total_price="1.00"))
            for n, d in enumerate(sale_dates)]
        path = os.path.join(folder, f"delivery-{i:04d}.parquet")
        schema = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("arrived_at", pa.timestamp("us", "UTC")), ("record", pa.string())])
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema), path)
        os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))

    deliver(0, "a.csv", ["2021-01-05", "2021-01-06"])
    deliver(1, "b.csv", ["2021-02-10"])           # moves the watermark to 2021-01-27
    deliver(2, "c.csv", ["2021-01-05"])           # arrives while 2021-01-05 closes: counted
    deliver(3, "a.csv", ["2021-01-05", "2021-01-06"])  # repeat delivery after both days closed
    deliver(4, "d.csv", ["2021-01-06"])           # a new record for a closed day
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    SD.start_store_daily(SI.read_landing(spark, folder, files_per_batch=1), f"{root}/out", f"{root}/ck",
                         lateness_days=14, available_now=True).awaitTermination()
    out = spark.read.parquet(f"{root}/out").collect()
    days = {r["sale_day"].isoformat(): r["records"] for r in out}
    assert days == {"2021-01-05": 2, "2021-01-06": 1}
    assert len(out) == 2


def test_registered_streams_see_new_deliveries(spark, medium, scratch):
    """Each job runs, a file is delivered, and the second run equals the batch result."""
    from stockroom import runs

    folder = tempfile.mkdtemp(prefix="growing-", dir=scratch)
    table = pq.read_table(os.path.join(medium, "feed_records.parquet"))
    names = table.column("file_name").to_pylist()
    first = pa.array([n != max(names) for n in names])
    path = os.path.join(folder, "feed_records.parquet")
    for part in (table.filter(first), table):
        pq.write_table(part, path)
        spark.catalog.refreshByPath(path)
        expected = ingest.csv_feed_ingest(read_records(spark, folder))
        for job in (runs.feed_stream_ingest, runs.incremental_file_load):
            assert_same_rows(job(spark, folder).collect(), expected.collect())
        total = expected.where(F.col("sale_date").isNotNull()).agg(F.sum("sale_total_price")).first()[0]
        assert runs.streaming_monthly_revenue(spark, folder).agg(F.sum("revenue")).first()[0] == total
