"""Which customer a hand-typed loyalty card belongs to, without known matches to learn from.

Cards and customers are compared where they share a combination of fields that
few customers hold. Each field then agrees, nearly agrees or differs. How much
that says is learned: how often it happens by chance from random pairs, how
often among true pairs by expectation maximization. Bayes' rule turns the sum
into a probability for every candidate of a card, and for "none of them".
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import strip_lower
from stockroom.operators.keys import materialize

FIELDS = ("first_name", "last_name", "age", "email", "country", "postal_code", "pet_type", "pet_name")

# A card meets the customers that equal it in all fields of one of these lines.
# A full card with one wrong field always keeps its email or all the other fields.
BLOCKS = (
    ("email",),
    ("postal_code",),
    ("first_name", "postal_code"),
    ("last_name", "postal_code"),
    ("first_name", "last_name"),
    ("first_name", "last_name", "age"),
    ("first_name", "last_name", "pet_name"),
    ("first_name", "last_name", "country", "pet_type"),
    ("first_name", "age", "country", "pet_type"),
    ("last_name", "age", "country", "pet_type"),
    ("first_name", "last_name", "age", "country", "postal_code", "pet_type", "pet_name"),
)

_MISSING, _DIFFERS, _NEAR, _EQUAL = -1, 0, 1, 2
# Shares of differing, near and equal fields among true pairs, before anything is learned.
_FIRST_GUESS = np.array([0.05, 0.15, 0.8])
_CHANCE_CUSTOMERS = 20  # random customers that each card is compared with


def _clean(df: DataFrame, key: str, prefix: str = "") -> DataFrame:
    """The key and the compared fields, texts without outer white space and in lower case; empty texts are NULL."""
    values = [F.col(prefix + f) if f == "age" else F.nullif(strip_lower(F.col(prefix + f)), F.lit("")) for f in FIELDS]
    return df.where(F.col(key).isNotNull()).select(key, *[v.alias(f) for v, f in zip(values, FIELDS)]).distinct()


def customer_profiles(feed: DataFrame) -> DataFrame:
    """``customer_id`` and every combination of attributes that the customer's sales hold."""
    return _clean(feed.withColumnRenamed("sale_customer_id", "customer_id"), "customer_id", "customer_")


def _blocks(df: DataFrame, key: str) -> DataFrame:
    """``key, block``: one row per line of BLOCKS whose fields are all filled."""
    def block(number: int, fields: Sequence[str]) -> Column:
        filled = F.lit(True)
        for f in fields:
            filled &= F.col(f).isNotNull()
        return F.when(filled, F.xxhash64(F.lit(number), *fields))

    every = F.array_compact(F.array(*[block(i, fields) for i, fields in enumerate(BLOCKS)]))
    return df.select(key, F.explode(every).alias("block")).distinct()


def candidates(cards: DataFrame, profiles: DataFrame, most: int = 50) -> DataFrame:
    """``card_no, customer_id``: pairs that share a block held by at most ``most`` customers.

    Larger blocks say too little by themselves; the longer combinations split them.
    """
    held = _blocks(profiles, "customer_id")
    telling = held.groupBy("block").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") <= most)
    return _blocks(cards, "card_no").join(telling.select("block"), "block").join(held, "block").select("card_no", "customer_id").distinct()


def _near_text(a: Column, b: Column) -> Column:
    """One letter apart, or two in texts of more than four letters (two swapped letters count as two)."""
    return F.levenshtein(a, b, 2).between(F.lit(1), F.when(F.length(a) > 4, 2).otherwise(1))


def compare(pairs: DataFrame, cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """How well each pair agrees in every field, by the customer's best value of that field."""
    both = pairs.join(cards.alias("a"), "card_no").join(profiles.alias("b"), "customer_id")
    exchanged = (F.col("a.first_name") == F.col("b.last_name")) & (F.col("a.last_name") == F.col("b.first_name"))

    def level(field: str) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        near = F.abs(a - b) <= 5 if field == "age" else _near_text(a, b)
        if field in ("first_name", "last_name"):
            near |= exchanged
        return F.when(a.isNull() | b.isNull(), _MISSING).when(a == b, _EQUAL).when(near, _NEAR).otherwise(_DIFFERS)

    return both.groupBy("card_no", "customer_id").agg(*[F.max(level(f)).alias(f) for f in FIELDS])


def _patterns(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of agreement levels (at most four to the number of fields) and how often each occurs."""
    rows = compared.groupBy(*FIELDS).count().collect()
    return np.array([r[:-1] for r in rows], dtype=int).reshape(-1, len(FIELDS)), np.array([r[-1] for r in rows], dtype=float)


def _shares(levels: np.ndarray, weight: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Share of each level in every field; ``guess`` counts as one more pair."""
    seen = np.stack([weight @ (levels == level) for level in (_DIFFERS, _NEAR, _EQUAL)], axis=1) + guess
    return seen / seen.sum(axis=1, keepdims=True)


def learn_weights(compared: DataFrame, by_chance: DataFrame, customers: int, rounds: int = 200) -> np.ndarray:
    """Log likelihood ratio of every field (rows) and level: differs, near, equal."""
    chance = _shares(*_patterns(by_chance), np.full(3, 1 / 3))
    levels, count = _patterns(compared)
    weights = np.log(_FIRST_GUESS / chance)
    for _ in range(rounds):
        score = sum(np.where(levels[:, i] == _MISSING, 0, weights[i, levels[:, i]]) for i in range(len(FIELDS)))
        matched = 1 / (1 + np.exp(np.clip(math.log(max(customers, 1)) - score, -500, 500)))
        before, weights = weights, np.log(_shares(levels, count * matched, _FIRST_GUESS) / chance)
        if np.abs(weights - before).max() < 1e-6:
            break
    return weights


def link_cards(signups: DataFrame, feed: DataFrame) -> DataFrame:
    """``card_no, customer_id, probability``: every card with its most probable customer.

    The customer is NULL where none reaches a probability of one half, for
    instance where two customers fit a card equally well. NULL fields say
    nothing. Equal candidates are decided for the smaller id.
    """
    cards, profiles = materialize(_clean(signups, "card_no")), materialize(customer_profiles(feed))
    ids = profiles.select("customer_id").distinct()
    customers = ids.count()
    compared = materialize(compare(candidates(cards, profiles), cards, profiles))

    buckets = F.lit(max(customers // _CHANCE_CUSTOMERS, 1))
    by_chance = cards.select("card_no", F.pmod(F.xxhash64("card_no"), buckets).alias("bucket")).join(
        ids.select("customer_id", F.pmod(F.xxhash64("customer_id", F.lit(1)), buckets).alias("bucket")), "bucket")
    weights = learn_weights(compared, compare(by_chance.drop("bucket"), cards, profiles), customers)

    score = F.lit(-math.log(max(customers, 1)))
    for field, (differs, near, equal) in zip(FIELDS, weights.tolist()):
        score += F.when(F.col(field) == _EQUAL, equal).when(F.col(field) == _NEAR, near).when(F.col(field) == _DIFFERS, differs).otherwise(0.0)
    best = compared.select("card_no", "customer_id", F.exp(score).alias("odds")).groupBy("card_no").agg(
        F.sum("odds").alias("total"), F.max(F.struct("odds", (-F.col("customer_id")).alias("id"))).alias("best"))
    linked = best.select("card_no", (-F.col("best.id")).alias("customer_id"), (F.col("best.odds") / (1 + F.col("total"))).alias("probability"))
    return cards.select("card_no").distinct().join(linked.where(F.col("probability") >= 0.5), "card_no", "left")
