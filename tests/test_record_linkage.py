"""Loyalty cards: misspelt copies find their customer, strangers stay unlinked."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockroom.plans.record_linkage import FIELDS, customer_profiles, link_cards
from stockroom.schemas import FEED_SCHEMA
from stockroom.sources.tables import read_feed, read_table

CARD = "card_no long, first_name string, last_name string, age int, email string, country string, postal_code string, pet_type string, pet_name string"


def misspelt(text, rng):
    at = rng.randrange(len(text))
    return text[:at] + rng.choice([c for c in "aeimnorst" if c != text[at]]) + text[at + 1:]


def test_misspelt_cards_and_strangers(spark, medium):
    """Made-up cards: copies of customers with one wrong letter, the same with exchanged names, and strangers."""
    rng, feed = random.Random(3), read_feed(spark, medium)
    full = customer_profiles(feed).dropna().orderBy("customer_id", "email").collect()
    cards, owner = [], {}
    for n, row in enumerate(rng.sample(full, 400)):
        values = {f: row[f] for f in FIELDS}
        field = rng.choice([f for f in FIELDS if f != "age"])
        values[field] = f" {misspelt(values[field], rng).upper()} "
        if n % 20 == 0:
            values["first_name"], values["last_name"] = values["last_name"], values["first_name"]
        cards.append((n, *values.values()))
        owner[n] = row.customer_id
    for n in range(400, 500):  # strangers share only age, country and pet type with a customer
        row = rng.choice(full)
        cards.append((n, f"Xq{n}", f"Zw{n}", row.age, f"q{n}@nowhere.example", row.country, f"#{n}#", row.pet_type, None))
    cards.append((500, *[None] * len(FIELDS)))
    given = read_table(spark, medium, "loyalty_signups").select("card_no", *FIELDS)
    found = {r.card_no: r for r in link_cards(given.unionByName(spark.createDataFrame(cards, CARD)), feed).collect()}
    assert len(found) == given.count() + len(cards)
    assert sum(found[n].customer_id == c for n, c in owner.items()) >= 0.98 * len(owner)
    assert all(found[n].customer_id is None and found[n].probability is None for n in range(400, 501))
    assert all(0.5 <= r.probability <= 1 for r in found.values() if r.customer_id is not None)


def test_customers_that_fit_equally_and_one_name_for_all(spark, medium):
    """A third of the sales carry one full name; two customers equal each other in all fields."""
    feed = read_feed(spark, medium)
    feed = feed.withColumn("customer_first_name", F.when(F.col("sale_customer_id") % 3 == 0, "Ann").otherwise(F.col("customer_first_name"))).withColumn(
        "customer_last_name", F.when(F.col("sale_customer_id") % 3 == 0, "Lee").otherwise(F.col("customer_last_name")))
    one = customer_profiles(feed.where("sale_customer_id % 3 = 0")).dropna().orderBy("customer_id").first()
    twin = feed.where(F.col("sale_customer_id") == one.customer_id).withColumn("sale_customer_id", F.lit(10**12))
    card = spark.createDataFrame([(1, *[one[f] for f in FIELDS])], CARD)
    assert link_cards(card, feed).first().customer_id == one.customer_id
    assert link_cards(card, feed.unionByName(twin)).first().customer_id is None


def test_empty_tables(spark):
    feed, card = spark.createDataFrame([], FEED_SCHEMA), [(1, "a", "b", 3, None, None, None, None, None)]
    assert link_cards(spark.createDataFrame([], CARD), feed).collect() == []
    assert [tuple(r) for r in link_cards(spark.createDataFrame(card, CARD), feed).collect()] == [(1, None, None)]
