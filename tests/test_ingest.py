"""CSV record parsing matches a plain-Python parser; edge cases parse as documented."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom import runs
from stockroom.plans import ingest
from stockroom.schemas import FEED_COLUMNS, RECORDS_SCHEMA
from stockroom.sources.tables import read_records

from .compare import assert_same_rows

_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_DEC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
_ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")
_US = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def _date(text):
    for pattern, order in ((_ISO, (0, 1, 2)), (_US, (2, 0, 1))):
        m = pattern.match(text)
        if m:
            y, mo, d = (int(m.group(i + 1)) for i in order)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


def _convert(text, kind):
    name = type(kind).__name__
    if name == "StringType" or text is None:
        return text, None
    if text == "":
        return None, None
    if name == "DateType":
        value = _date(text)
        return value, (None if value is not None else "bad_date")
    if name in ("IntegerType", "LongType"):
        bits = 31 if name == "IntegerType" else 63
        if _INT.match(text) and -(2 ** bits) <= int(text) < 2 ** bits:
            return int(text), None
        return None, "bad_number"
    if _DEC.match(text):
        value = Decimal(text.strip()).quantize(Decimal("0.01") if kind.scale == 2 else Decimal("0.1"),
                                               rounding=ROUND_HALF_UP)
        if len(value.as_tuple().digits) - (-value.as_tuple().exponent) <= kind.precision - kind.scale:
            return value, None
    return None, "bad_number"


def python_parse(rows):
    """Brute force: parse each record of each file's first delivery with the csv module."""
    first = {}
    for r in rows:
        if r["file_name"] not in first or r["arrived_at"] < first[r["file_name"]]:
            first[r["file_name"]] = r["arrived_at"]
    good, bad = [], []
    for r in rows:
        if r["arrived_at"] != first[r["file_name"]] or r["record_no"] == 0:
            continue
        fields = next(csv.reader(io.StringIO(r["record"], newline=""), quoting=csv.QUOTE_NOTNULL))
        if len(fields) != len(FEED_COLUMNS):
            bad.append((r["file_name"], r["record_no"], "field_count"))
            continue
        values, reason = [], None
        for text, (_, kind) in zip(fields, FEED_COLUMNS):
            value, failed = _convert(text, kind)
            reason = reason or failed
            values.append(value)
        if reason:
            bad.append((r["file_name"], r["record_no"], reason))
        else:
            good.append((r["file_name"], r["record_no"], *values))
    return good, bad


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_python_parser(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = pq.read_table(os.path.join(folder, "feed_records.parquet")).to_pylist()
    good, bad = python_parse(rows)
    assert_same_rows(runs.csv_feed_ingest(spark, folder).collect(), good)
    quarantine = runs.csv_feed_quarantine(spark, folder).select("file_name", "record_no", "reason").collect()
    assert_same_rows(quarantine, bad)


HEADER = ",".join(name for name, _ in FEED_COLUMNS)


def _record(**overrides):
    # Made-up values for the test, in feed column order.
    base = {name: "" for name, _ in FEED_COLUMNS}
    base.update(id="1", customer_first_name="Ann", sale_date="2021-03-04", sale_quantity="2",
                sale_total_price="10.50", product_price="5.25", customer_postal_code="00123")
    base.update(overrides)
    return ",".join(base[name] for name, _ in FEED_COLUMNS)


def test_edge_cases(spark):
    at = dt.datetime(2021, 3, 10, tzinfo=dt.timezone.utc)
    records = [
        ("a (1).csv", 0, at, HEADER),
        ("a (1).csv", 1, at, _record(product_description='"Soft, ""cozy""\nbed \\ mat"', store_name='""')),
        ("a (1).csv", 2, at, _record(sale_date="1/5/2021")),
        ("a (1).csv", 3, at, _record(sale_quantity="many")),
        ("a (1).csv", 4, at, _record(sale_date="2/30/2021")),
        ("a (1).csv", 5, at, _record()[: _record().rindex(",")]),
        ("a (1).csv", 6, at, _record(customer_age="99999999999")),
        ("a (1).csv", 1, at + dt.timedelta(days=2), _record(id="2")),
    ]
    df = spark.createDataFrame(records, RECORDS_SCHEMA)
    good = {r["record_no"]: r for r in ingest.csv_feed_ingest(df).collect()}
    assert sorted(good) == [1, 2]
    assert good[1]["product_description"] == 'Soft, "cozy"\nbed \\ mat'
    assert good[1]["store_name"] == ""
    assert good[1]["store_city"] is None
    assert good[1]["customer_postal_code"] == "00123"
    assert good[1]["id"] == 1
    assert good[1]["sale_date"] == dt.date(2021, 3, 4)
    assert good[2]["sale_date"] == dt.date(2021, 1, 5)
    reasons = {r["record_no"]: r["reason"] for r in ingest.csv_feed_quarantine(df).collect()}
    assert reasons == {3: "bad_number", 4: "bad_date", 5: "field_count", 6: "bad_number"}
    with pytest.raises(ingest.BadRecordsError):
        ingest.csv_feed_ingest(df, strict=True)


def test_file_audit_flags_changed_repeat(spark):
    at = dt.datetime(2021, 3, 10, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(days=1)
    records = [
        ("same.csv", 0, at, HEADER), ("same.csv", 1, at, _record()),
        ("same.csv", 0, later, HEADER), ("same.csv", 1, later, _record()),
        ("changed.csv", 0, at, HEADER), ("changed.csv", 1, at, _record()),
        ("changed.csv", 0, later, HEADER), ("changed.csv", 1, later, _record(id="7")),
    ]
    df = spark.createDataFrame(records, RECORDS_SCHEMA)
    audit = {r["file_name"]: r for r in ingest.file_load_audit(df).collect()}
    assert audit["same.csv"]["same_content"] is True
    assert audit["changed.csv"]["same_content"] is False
    assert audit["same.csv"]["deliveries"] == 2 and audit["same.csv"]["records"] == 1


def test_append_binds_by_name_and_keeps_existing_rows(spark, small, scratch):
    import tempfile

    from stockroom.sources.tables import read_feed

    path = tempfile.mkdtemp(prefix="feed-table-", dir=scratch) + "/feed"
    feed = read_feed(spark, small)
    # The stored table has its columns in another order than the appended rows.
    feed.select(*reversed(feed.columns)).write.parquet(path)
    records = spark.read.parquet(os.path.join(small, "feed_records.parquet"))
    after = ingest.append_to_feed_table(path, records)
    expected = ingest.append_ingested_feed(feed, records)
    assert_same_rows(after.collect(), expected.collect())
    assert after.count() == feed.count() + ingest.csv_feed_ingest(records).count()


def test_load_writes_feed_and_quarantine(spark, medium, scratch):
    import tempfile

    target = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    records = spark.read.parquet(os.path.join(medium, "feed_records.parquet"))
    stored = ingest.load_delivered_files(records, target)
    assert_same_rows(stored.collect(), ingest.csv_feed_ingest(records).collect())
    assert spark.read.parquet(f"{target}/quarantine").count() == ingest.csv_feed_quarantine(records).count()
    with pytest.raises(ingest.BadRecordsError):
        ingest.load_delivered_files(records, tempfile.mkdtemp(prefix="strict-", dir=scratch), strict=True)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_late_records_match_python(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = pq.read_table(os.path.join(folder, "feed_records.parquet")).to_pylist()
    good, _ = python_parse(rows)
    first = {}
    for r in rows:
        if r["file_name"] not in first or r["arrived_at"] < first[r["file_name"]]:
            first[r["file_name"]] = r["arrived_at"]
    date_index = [n for n, _ in FEED_COLUMNS].index("sale_date") + 2
    per = {}
    for g in good:
        arrived = first[g[0]]
        day = arrived.astimezone(dt.timezone.utc).date()
        late = None if g[date_index] is None else (day - g[date_index]).days
        n, k, worst = per.get(g[0], (0, 0, None))
        per[g[0]] = (n + 1, k + (late is not None and late > 30),
                     worst if late is None else (late if worst is None else max(worst, late)))
    expected = [(f, first[f], n, k, w) for f, (n, k, w) in per.items()]
    assert_same_rows(runs.late_record_report(spark, folder).collect(), expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_revenue_completeness_matches_python(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = pq.read_table(os.path.join(folder, "feed_records.parquet")).to_pylist()
    first = {}
    for r in rows:
        first[r["file_name"]] = min(first.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    names = ["file_name", "record_no", *(n for n, _ in FEED_COLUMNS)]
    months = {}
    for g in (dict(zip(names, g)) for g in python_parse(rows)[0]):
        if g["sale_date"] is not None:
            arrived = first[g["file_name"]].astimezone(dt.timezone.utc).date().replace(day=1)
            months.setdefault(g["sale_date"].replace(day=1), {}).setdefault(arrived, []).append(g["sale_total_price"])
    total = lambda prices: sum(p for p in prices if p is not None) if any(p is not None for p in prices) else None
    expected = []
    for sale_month, arrivals in months.items():
        everything = total([p for prices in arrivals.values() for p in prices])
        for month, prices in arrivals.items():
            known = total([p for m, ps in arrivals.items() if m <= month for p in ps])
            share = None if known is None or not everything else float(known) / float(everything)
            expected.append((sale_month, month, len(prices), total(prices), known, share))
    assert_same_rows(runs.monthly_revenue_completeness(spark, folder).collect(), expected)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_file_audit_matches_python(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = pq.read_table(os.path.join(folder, "feed_records.parquet")).to_pylist()
    _, bad = python_parse(rows)
    deliveries = {}
    for r in rows:
        deliveries.setdefault(r["file_name"], {}).setdefault(r["arrived_at"], set()).add((r["record_no"], r["record"]))
    expected = []
    for name, by_time in deliveries.items():
        times = sorted(by_time)
        content = by_time[times[0]]
        records = sum(1 for no, _ in content if no > 0)
        bad_here = sum(1 for b in bad if b[0] == name)
        same = all(by_time[t] == content for t in times)
        expected.append((name, len(times), times[0], times[-1], records, bad_here, same))
    assert_same_rows(runs.file_load_audit(spark, folder).collect(), expected)


def test_open_and_bare_quotes(spark):
    arrived = dt.datetime(2024, 1, 1)
    whole = _record()
    broken = {1: _record(store_name='"open'), 2: _record(supplier_country='"open'), 3: whole + ",more", 4: whole.rsplit(",", 1)[0]}
    fine = {5: _record(store_name='5" wide', store_city='6" long'), 6: _record(supplier_country='""'), 7: whole}
    rows = [("f.csv", n, arrived, text) for n, text in (broken | fine).items()]
    records = spark.createDataFrame(rows, "file_name string, record_no long, arrived_at timestamp, record string")
    assert {r.record_no: r.reason for r in ingest.csv_feed_quarantine(records).collect()} == dict.fromkeys(broken, "field_count")
    good = {r.record_no: r for r in ingest.csv_feed_ingest(records).collect()}
    assert set(good) == set(fine) and good[5].store_name == '5" wide' and good[5].store_city == '6" long'


def test_files_load_in_order_of_arrival_and_resume(spark, medium, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    records = read_records(spark, medium)
    target = tempfile.mkdtemp(prefix="in-turn-", dir=scratch)
    write, lines = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        lines.append(path)
        if sum(p.endswith("/log") for p in lines) == 3:
            raise RuntimeError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError):
        ingest.load_files_in_turn(records, target)
    monkeypatch.undo()
    deliveries = [r.file_name for r in records.groupBy("file_name").agg(F.min("arrived_at").alias("at")).orderBy("at", "file_name").collect()]
    log = lambda: [r.file_name for r in spark.read.parquet(f"{target}/log").orderBy("number").collect()]
    assert len(deliveries) > 2 and log() == deliveries[:2]
    assert {r.file_name for r in ingest.loaded_records(spark, target).select("file_name").distinct().collect()} == set(deliveries[:2])
    for _ in range(2):
        assert_same_rows(ingest.load_files_in_turn(records, target).collect(), ingest.csv_feed_ingest(records).collect())
    assert log() == deliveries
    assert_same_rows(ingest.loaded_records(spark, target, good=False).collect(), ingest.csv_feed_quarantine(records).collect())


def test_load_goes_on_after_a_stop_within_a_log_line(spark, medium, scratch):
    records = read_records(spark, medium)
    expected = ingest.csv_feed_ingest(records).collect()
    target = tempfile.mkdtemp(prefix="in-turn-", dir=scratch)
    # Made up for the test: the first line's write had only just begun.
    os.makedirs(f"{target}/log/_temporary/0")
    assert_same_rows(ingest.load_files_in_turn(records, target).collect(), expected)
    # Made up for the test: the last line was written, but its write had not ended.
    last = spark.read.parquet(f"{target}/log").orderBy(F.desc("number")).select(F.col("_metadata.file_name")).first()[0]
    task = f"{target}/log/_temporary/0/task_202401010000001_0001_m_000000"
    os.makedirs(task)
    for name in (last, f".{last}.crc"):
        os.rename(f"{target}/log/{name}", f"{task}/{name}")
    for _ in range(2):
        assert_same_rows(ingest.load_files_in_turn(records, target).collect(), expected)
    assert_same_rows(ingest.loaded_records(spark, target, good=False).collect(), ingest.csv_feed_quarantine(records).collect())


def test_load_in_turn_without_data_records(spark, small, scratch):
    records = read_records(spark, small)
    target = tempfile.mkdtemp(prefix="in-turn-", dir=scratch)
    for part in (records.limit(0), records.where("record_no = 0")):
        loaded = ingest.load_files_in_turn(part, target)
        assert loaded.count() == 0 and loaded.dtypes == ingest.csv_feed_ingest(records).dtypes
        assert ingest.loaded_records(spark, target, good=False).count() == 0
