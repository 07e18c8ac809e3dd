"""Cover trees and codebooks against comparing every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stockroom.llm import vector_codes
from stockroom.llm.vector_codes import assign, compress_vectors, cover_tree, squares

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, parts, entries, rounds, scale=1024):
    """Codes and errors by id, and codebooks, in Python's whole numbers."""
    kept = {i: [math.floor(float(np.float32(x)) * scale) for x in v] for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    square = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (square(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(v[p], book)].append(v[p])
            books[p] = [[sum(x) // len(o) for x in zip(*o)] if o else e for o, e in zip(own, book)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (c, sum(square(cut[i][p], books[p][c[p]]) for p in range(parts))) for i, c in codes.items()}, books


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_equals_comparing_all(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_codes, "TREE", 50)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + spread * rng.normal(size=8)).tolist(), i % 3, "x") for i in range(300)]
    rows += [(1000 + i, rows[0][1], None, "x") for i in range(30)] + [(-3, None, 1, "x"), (-2, [float("nan")] * 8, 1, "x"), (-1, [None] * 8, 1, "x")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=2, entries=12, rounds=3)
    wanted, wanted_books = plain(rows, 2, 12, 3)
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    found = coded.collect()
    assert {r.vec_id: (r.codes, r.error) for r in found} == wanted and len(found) == len(wanted)
    assert {(r.vec_id, r.label) for r in found} == {(r[0], r[2]) for r in rows if r[0] >= 0}
    assert books.tolist() == wanted_books


def test_trees_keep_near_points_together():
    rng = np.random.default_rng(1)
    points = np.concatenate([c + rng.integers(-5, 5, (100, 4)) for c in rng.integers(-4000, 4000, (6, 4))])
    tree = cover_tree(points)
    assert sorted(tree.order) == list(range(600))
    for start, stop, radius in zip(tree.start, tree.stop, tree.radius):
        assert squares(points[tree.order[start:start + 1]], points[tree.order[start:stop]]).max() <= radius**2 + 1e-6
    start, stop, entry = assign(tree, points[tree.order], points[::100])
    assert len(start) < 60  # most points are assigned by the ball
    wanted = squares(points[tree.order], points[::100]).argmin(axis=1)
    assert all((wanted[a:b] == e).all() for a, b, e in zip(start, stop, entry)) and (stop - start).sum() == 600


def test_few_or_uneven_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert coded.count() == 0 and books.shape[:2] == (4, 0)
    coded, books = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, ""), (2, [1.0], None, ""), (2, [], None, "")], SCHEMA), parts=2)
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == [(1, [0, 0], 0), (2, [1, 1], 0), (2, [2, 1], 0)]
