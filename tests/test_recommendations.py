"""Recommendations: as many as there are, none owned, and better than a bestseller list where tastes differ."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockroom.plans import recommendations
from stockroom.plans.recommendations import best_products, purchases, recommend
from stockroom.sources.tables import read_feed

SCHEMA = "customer_id long, product_id long, lines long"


def check(bought, found, k=10):
    """Counts, order and novelty of the recommendations."""
    own, every = defaultdict(set), {p for _, p, _ in bought}
    for customer, product, _ in bought:
        own[customer].add(product)
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.customer_id, r.rank)):
        got[r.customer_id].append(r)
    for customer, products in own.items():
        rows = got.pop(customer, [])
        assert len(rows) == min(k, len(every) - len(products))
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.product_id for r in rows} - products) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert not got


def test_every_customer_of_the_feed(spark, medium):
    bought = purchases(read_feed(spark, medium))
    check([tuple(r) for r in bought.collect()], recommend(bought).collect())


def test_customers_who_own_nearly_everything(spark):
    bought = [(1, p, 1) for p in range(40)] + [(2, p, 1) for p in range(35)] + [(3, 5, 9), (2**40, 2**41, 1), (2**40, 5, 2)]
    check(bought, recommend(spark.createDataFrame(bought, SCHEMA)).collect())
    assert recommend(spark.createDataFrame([], SCHEMA)).collect() == []


def test_beats_a_bestseller_list(spark):
    """Made-up customers of three tastes, each buying mostly within their taste."""
    rng = random.Random(1)
    bought, hidden = [], {}
    for customer in range(300):
        taste = customer % 3
        own = {rng.randrange(30) + 30 * (taste if rng.random() < 0.9 else rng.randrange(3)) for _ in range(12)}
        hidden[customer] = next(p for p in own if p // 30 == taste)
        bought += [(customer, p, 1) for p in own if p != hidden[customer]]
    found = recommend(spark.createDataFrame(bought, SCHEMA)).collect()
    hits = sum(hidden[r.customer_id] == r.product_id for r in found)
    own = defaultdict(set)
    for customer, product, _ in bought:
        own[customer].add(product)
    best = [p for p, _ in Counter(p for _, p, _ in bought).most_common()]
    plain = sum(hidden[c] in [p for p in best if p not in own[c]][:10] for c in hidden)
    assert hits > 1.8 * plain


@pytest.mark.parametrize("part", [1 << 20, 700])
def test_search_equals_comparing_everything(spark, monkeypatch, part):
    """Whole-number vectors, many of them equal or zero, in one part and in several."""
    monkeypatch.setattr(recommendations, "_PRODUCTS", part)
    monkeypatch.setattr(recommendations, "_CUSTOMERS", 150)
    monkeypatch.setattr(recommendations, "_PACK", 100)
    rng = random.Random(2)
    products = {i: [float(rng.randint(-3, 3) * (i % 7 == 0)), float(rng.randint(-1, 2))] for i in range(1, 2001)}
    customers = {u: ([float(rng.randint(-2, 2)), float(rng.randint(-2, 2))], rng.sample(range(1, 2001), 1995 if u == 5 else u % 60)) for u in range(1, 401)}
    asked = spark.createDataFrame([(u, v, own) for u, (v, own) in customers.items()], "user int, features array<float>, owned array<int>")
    found = defaultdict(list)
    for r in best_products(asked, spark.createDataFrame(list(products.items()), "id int, features array<float>"), 10, 2).collect():
        found[r.user].append((-r.rating, r.item))
    for user, (v, own) in customers.items():
        every = sorted((-(v[0] * p[0] + v[1] * p[1]), i) for i, p in products.items() if i not in set(own))
        assert sorted(found[user])[:10] == every[:10]


def test_short_vectors_are_left_out_unseen():
    """Products too short to reach a customer's best ones are not compared: here they would be NaN."""
    offered = np.full((100_000, 2), float("nan"), "float32")
    offered[:300] = [[300 - i, 0] for i in range(300)]
    length = np.maximum(300 - np.arange(100_000), 0).astype("float32")
    none = np.zeros(0, int)
    best = recommendations._best_of(offered[:5], offered, length, np.arange(100_000, dtype="int32"), none, none, 3)
    assert [sorted(row) for row in recommendations._items(best).tolist()] == [[0, 1, 2]] * 5
