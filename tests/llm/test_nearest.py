"""The Voronoi join against comparing every query with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from stockroom.llm import nearest
from stockroom.llm.nearest import query_groups, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows, asks, k, scale=64):
    whole = {i: [math.floor(float(np.float32(x)) * scale) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(asks, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, asks, k):
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA).repartition(3), asks, k=k, pivots=8)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_comparing_all(spark, monkeypatch, spread):
    # Small packs and groups, so that cells are split and bounds leave packs out.
    monkeypatch.setattr(nearest, "PACK", 16)
    monkeypatch.setattr(nearest, "GROUP", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * 2
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=8)).tolist(), "x") for i in range(600)]
    assert search(spark, rows, F.col("vec_id") % 7 == 0, 5) == plain(rows, lambda i: i % 7 == 0, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], None), (1, None, None), (2, [float("nan"), 1.0], None), (3, [None, 1.0], None), (4, [float("inf"), 1.0], None),
            (5, [1.0], None), (6, [], None), (7, [1.0, 2.0], None), (8, [1.0, 2.0], None), (None, [9.0, 9.0], None), (9, [0.0, 0.0], None), (10, [-1.0, -2.0], None)]
    assert search(spark, rows, F.col("vec_id") >= 0, 3) == plain(rows, lambda i: True, 3)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), float(i), -float(2**19)], "x") for i in range(40)]
    assert search(spark, rows, F.col("vec_id") < 3, 20) == plain(rows, lambda i: i < 3, 20)


def test_nothing_to_find(spark):
    assert search(spark, [], F.col("vec_id") == 0, 3) == []
    assert search(spark, [(1, [1.0], None)], F.col("vec_id") == 0, 3) == []
    assert search(spark, [(1, [1.0], None)], F.col("vec_id") == 1, 3) == []


def test_large_cells_get_several_groups():
    groups = query_groups({0: 3 * nearest.GROUP, 1: 5, 2: 6}, np.array([[0.0], [1.0], [2.0]]))
    assert groups[0] == (0, 3) and groups[1] == groups[2] == (3, 1)
