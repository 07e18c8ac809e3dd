"""CSV files load into the typed feed and round-trip exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from stockroom.sources import csv_files
from stockroom.sources.sinks import write_csv
from stockroom.sources.tables import read_feed

from .compare import assert_same_rows
from .test_ingest import HEADER, _record


def test_feed_round_trips_through_csv(spark, small, scratch):
    feed = read_feed(spark, small)
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    write_csv(feed, folder)
    back = csv_files.load_feed_csv(spark, folder)
    assert_same_rows(back.collect(), feed.collect())


def test_edge_cases_and_strict_mode(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    good = [_record(product_description='"Soft, ""cozy""\nbed \\ mat"', store_name='""'), _record(sale_date="1/5/2021")]
    with open(os.path.join(folder, "pet sales export (1).csv"), "w", newline="") as out:
        out.write("\n".join([HEADER, *good]) + "\n")
    rows = csv_files.load_feed_csv(spark, folder).collect()
    assert len(rows) == 2
    first = [r for r in rows if r["product_description"]][0]
    assert first["product_description"] == 'Soft, "cozy"\nbed \\ mat'
    assert first["store_name"] == "" and first["store_city"] is None and first["customer_postal_code"] == "00123"
    with open(os.path.join(folder, "pet sales export (2).csv"), "w", newline="") as out:
        out.write("\n".join([HEADER, _record(sale_quantity="many")]) + "\n")
    with pytest.raises(csv_files.BadFileRecordsError):
        csv_files.load_feed_csv(spark, folder)
    assert len(csv_files.load_feed_csv(spark, folder, strict=False).collect()) == 2


@pytest.mark.parametrize("end", ["", "\n"])
def test_a_file_that_ends_inside_a_quoted_field(spark, scratch, end):
    """The last field of the last record is deliberately left open."""
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    start, last = _record().rsplit(",", 1)
    with open(os.path.join(folder, "open.csv"), "w", newline="") as out:
        out.write("\n".join([HEADER, _record(), f'{start},"{last}']) + end)
    with pytest.raises(csv_files.BadFileRecordsError) as error:
        csv_files.load_feed_csv(spark, folder)
    assert "unclosed_quote" in {r.reason for r in error.value.bad.collect()}
