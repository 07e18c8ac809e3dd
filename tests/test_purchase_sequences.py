"""Frequent purchase sequences against a search of all sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from stockroom.plans.purchase_sequences import category_purchases, frequent_sequences
from stockroom.sources.tables import read_feed

SCHEMA = "customer_id long, day date, item string"


def follows(days, sequence):
    """Whether the items can be bought in this order, each on a later day."""
    last = date.min
    for item in sequence:
        last = min((d for d, i in days if i == item and d > last), default=None)
        if last is None:
            return False
    return True


def search(rows, percent):
    history = defaultdict(set)
    for customer, day, item in rows:
        history[customer].add((day, item))
    items, found, grown = sorted({i for _, _, i in rows}), {}, [()]
    while grown:
        counts = {s + (i,): sum(follows(h, s + (i,)) for h in history.values()) for s in grown for i in items}
        grown = [s for s, n in counts.items() if n * 100 >= percent * len(history)]
        found |= {s: counts[s] for s in grown if len(s) > 1}
    return found


@pytest.mark.parametrize("percent", [10, 35])
def test_equals_a_search_of_all_sequences(spark, percent):
    rng = random.Random(percent)
    rows = [(c, date(2024, 1, 1) + timedelta(rng.randrange(12)), rng.choice(["a", "b", "c", "", "D"])) for c in range(40) for _ in range(rng.randrange(1, 9))]
    rows += rows[:30] + [(99, date(2024, 1, 1) + timedelta(d), "b") for d in range(40)]
    found = frequent_sequences(spark.createDataFrame(rows, SCHEMA), percent).collect()
    assert len(found) == len({tuple(r.sequence) for r in found})
    assert {tuple(r.sequence): r.customers for r in found} == search(rows, percent)


def test_shorter_sequences_have_as_many_customers(spark, small):
    found = {tuple(r.sequence): r.customers for r in frequent_sequences(category_purchases(read_feed(spark, small))).collect()}
    assert found
    for sequence, customers in found.items():
        if len(sequence) > 2:
            assert all(found[sequence[:i] + sequence[i + 1:]] >= customers for i in range(len(sequence)))


def test_no_purchases(spark):
    assert frequent_sequences(spark.createDataFrame([], SCHEMA)).collect() == []
