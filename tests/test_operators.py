"""Operators: dense keys, first row per key, top-k, constraint checks, statistics, ratios."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockroom.functions.columns import ratio, relative_change, strip_lower
from stockroom.operators.checks import count_orphans, duplicate_keys, null_rows
from stockroom.operators.keys import asc_nulls_first, first_per_key, surrogate_key
from stockroom.operators.ranking import top_k, top_k_per_group
from stockroom.operators.stats import pearson


@pytest.mark.parametrize("partitions", [None, 1, 7, 64])
def test_surrogate_key_equals_global_row_number(spark, partitions):
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 97 == 0, None).otherwise((F.col("id") * 7919) % 10007).alias("k"),
        (F.col("id") % 3).alias("g"))
    keyed = surrogate_key(rows, "sk", asc_nulls_first(["k", "g"]), partitions=partitions)
    expected = rows.select("*", F.row_number().over(Window.orderBy(*asc_nulls_first(["k", "g"]))).alias("rn"))
    joined = keyed.join(expected, keyed["k"].eqNullSafe(expected["k"]) & (keyed["g"] == expected["g"]))
    # Keys tie only where (k, g) tie, and then take one of the tied numbers.
    assert keyed.count() == 5000
    assert keyed.agg(F.min("sk"), F.max("sk"), F.count_distinct("sk")).first() == (1, 5000, 5000)
    spans = expected.groupBy("k", "g").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"))
    check = keyed.join(spans, keyed["k"].eqNullSafe(spans["k"]) & (keyed["g"] == spans["g"]))
    assert check.where((F.col("sk") < F.col("lo")) | (F.col("sk") > F.col("hi"))).count() == 0
    assert joined.count() >= 5000


def test_surrogate_key_offset(spark):
    keyed = surrogate_key(spark.range(10).select(F.col("id").alias("k")), "sk", asc_nulls_first(["k"]), offset=100)
    assert sorted(r["sk"] for r in keyed.collect()) == list(range(101, 111))


def test_first_per_key_is_the_same_under_any_partitioning(spark):
    # Made-up rows: key 1 has two rows on its earliest date that differ only in a later column.
    rows = [(1, "2021-01-02", "b"), (1, "2021-01-01", "z"), (1, "2021-01-01", "a"), (2, None, "q"),
            (2, "2020-05-05", "p"), (None, "2020-01-01", "n"), (None, "2019-01-01", "m")]
    df = spark.createDataFrame(rows, "k int, d string, v string").withColumn("d", F.to_date("d"))
    order = asc_nulls_first(["d", "v"])
    expected = sorted(map(tuple, first_per_key(df, ["k"], order).collect()), key=str)
    for n in (1, 3, 8):
        got = sorted(map(tuple, first_per_key(df.repartition(n), ["k"], order).collect()), key=str)
        assert got == expected
    winners = {r["k"]: r["v"] for r in first_per_key(df, ["k"], order).collect()}
    assert winners == {1: "a", 2: "q", None: "m"}


def test_top_k_cuts_ties(spark):
    df = spark.createDataFrame([(i, 10 if i < 5 else i) for i in range(20)], "id int, v int")
    got = [r["id"] for r in top_k(df, 3, [F.col("v").desc(), F.col("id").asc()]).collect()]
    assert got == [19, 18, 17]
    per = top_k_per_group(df.withColumn("g", F.col("id") % 2), ["g"], 2, [F.col("v").asc(), F.col("id").asc()])
    assert sorted((r["g"], r["rank"], r["id"]) for r in per.collect()) == [(0, 1, 6), (0, 2, 8), (1, 1, 5), (1, 2, 7)]


def test_checks_find_planted_faults(spark):
    # Made-up rows with one NULL name, one repeated key, two NULL keys and one orphan parent link.
    child = spark.createDataFrame([(1, "a", 10), (2, None, 10), (2, "c", 11), (None, "d", None), (None, "e", 99)],
                                  "k int, name string, parent int")
    parent = spark.createDataFrame([(10,), (11,)], "id int")
    assert null_rows(child, ["name"]).first()[0] == 1
    assert [tuple(r) for r in duplicate_keys(child, ["k"]).collect()] == [(2, 2)]
    assert count_orphans(child, "parent", parent, "id").first()[0] == 1
    assert count_orphans(child.where("parent < 50"), "parent", parent, "id").first()[0] == 0


def test_pearson_edge_cases(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert pearson(one, "x", "y").first()[0] is None
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert pearson(constant, "x", "y").first()[0] is None
    nulls = spark.createDataFrame([(None, 1.0), (1.0, 2.0), (2.0, 3.0)], "x double, y double")
    assert abs(pearson(nulls, "x", "y").first()[0] - 1.0) < 1e-12


def test_ratio_and_change_never_raise(spark):
    df = spark.createDataFrame([(1, 0), (None, 2), (3, 4)], "a int, b int")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [None, None, 0.75]
    assert [r[0] for r in df.select(relative_change(F.col("a"), F.col("b"))).collect()] == [None, None, -0.25]


def test_strip_lower_handles_unicode_space_and_case(spark):
    df = spark.createDataFrame([("  ANNA ",), ("Émile ",), ("ВАСЯ",)], "s string")
    assert [r[0] for r in df.select(strip_lower(F.col("s"))).collect()] == ["anna", "émile", "вася"]


def test_lookup_join_broadcasts_only_within_limits(spark):
    import contextlib
    import io

    from stockroom.operators.joins import lookup_join

    fact = spark.range(100).select((F.col("id") % 10).alias("k"))
    lookup = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("v"))

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(lookup_join(fact, lookup, "k"))
        spark.conf.set("stockroom.broadcast.maxRows", "5")
        assert "BroadcastHashJoin" not in plan(lookup_join(fact, lookup, "k"))
        spark.conf.unset("stockroom.broadcast.maxRows")
        spark.conf.set("stockroom.broadcast.maxBytes", "100")
        assert "BroadcastHashJoin" not in plan(lookup_join(fact, lookup, "k"))
        spark.conf.set("stockroom.broadcast.maxBytes", "5000")
        assert "BroadcastHashJoin" in plan(lookup_join(fact, lookup, "k"))
        long_texts = lookup.withColumn("v", F.array(F.repeat("v", F.lit(1000))))
        assert "BroadcastHashJoin" not in plan(lookup_join(fact, long_texts, "k"))
    finally:
        spark.conf.unset("stockroom.broadcast.maxBytes")
        spark.conf.unset("stockroom.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert lookup_join(fact, lookup, "k").count() == 100
