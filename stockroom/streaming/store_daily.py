"""Per-store daily revenue from the record stream, closed by an event-time watermark.

Event time is the sale date (as UTC midnight). The watermark is the latest
sale date seen so far minus the allowed lateness. Each (store, day) total is
emitted once, in the micro-batch where the watermark passes the end of that
day; a record that reaches a micro-batch after its day was emitted (it is
older than the previous batch's watermark) is dropped, and a repeated
delivery of a record is counted once while its day is open. State is
bounded by the lateness: closed days are evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.sources.csv_records import parse_records


def store_daily_revenue(records: DataFrame, lateness_days: int = 14) -> DataFrame:
    """Streaming (store_name, sale_day, revenue, quantity, records), appended as days close."""
    good = parse_records(records.where(F.col("record_no") > 0)).where(F.col("_reason").isNull())
    events = good.where(F.col("store_name").isNotNull() & F.col("sale_date").isNotNull()).select(
        "file_name", "record_no", "store_name", "sale_total_price", "sale_quantity",
        # A sale dated after its arrival is a typing mistake; it must not close the days before it.
        F.least(F.timestamp_seconds(F.unix_date("sale_date").cast("long") * 86400), "arrived_at").alias("event_time"),
    )
    watermarked = events.withWatermark("event_time", f"{lateness_days} days")
    unique = watermarked.dropDuplicatesWithinWatermark(["file_name", "record_no"])
    daily = unique.groupBy(F.window("event_time", "1 day"), "store_name").agg(
        F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"),
        F.sum("sale_quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("records"),
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return daily.select("store_name", day.alias("sale_day"), "revenue", "quantity", "records")


def start_store_daily(records: DataFrame, path: str, checkpoint: str, lateness_days: int = 14,
                      available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append closed (store, day) totals to Parquet at ``path``; the file sink commits exactly once."""
    writer = (
        store_daily_revenue(records, lateness_days).writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
