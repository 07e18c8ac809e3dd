"""Feed audits match their expected-result SQL, on regular and on deliberately dirty tables."""

from __future__ import annotations

import os

import pytest

from stockroom import runs
from stockroom.plans.feed_quality_sql import FEED_QUALITY_SQL

from .compare import check_against_sql


@pytest.mark.parametrize("name", sorted(FEED_QUALITY_SQL))
def test_matches_sql(spark, medium, name):
    check_against_sql(getattr(runs, name)(spark, medium), FEED_QUALITY_SQL[name], medium)


@pytest.mark.parametrize("name", sorted(FEED_QUALITY_SQL))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    check_against_sql(getattr(runs, name)(spark, odd), FEED_QUALITY_SQL[name], odd)


def test_duplicates_are_exact_when_row_hashes_collide(spark):
    from pyspark.sql import functions as F

    from stockroom.plans.feed_quality import feed_duplicate_rows
    from stockroom.schemas import FEED_SCHEMA

    # Made-up rows: the hash skips NULLs, so moving a value to the next NULL column keeps the hash.
    base = spark.range(1).select([F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])
    a = base.withColumn("customer_first_name", F.lit("Ann"))
    b = base.withColumn("customer_last_name", F.lit("Ann"))
    assert a.select(F.xxhash64(*a.columns)).first()[0] == b.select(F.xxhash64(*b.columns)).first()[0]
    rows = a.unionByName(b).unionByName(a)
    dupes = feed_duplicate_rows(rows).collect()
    assert len(dupes) == 1 and dupes[0]["copies"] == 2 and dupes[0]["customer_first_name"] == "Ann"
