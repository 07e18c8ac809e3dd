"""The orders in which customers typically buy product categories.

Sequences grow by one category at a time. A customer who follows a sequence is
kept with the earliest day on which it can be complete; any later purchase may
extend it. A sequence that too few customers follow is never extended, since no
longer one that begins with it can have more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.joins import lookup_join
from stockroom.operators.keys import materialize


def category_purchases(feed: DataFrame) -> DataFrame:
    """``customer_id, day, item``: the days on which each customer bought a product category."""
    return feed.select(F.col("sale_customer_id").alias("customer_id"), F.col("sale_date").alias("day"), F.col("product_category").alias("item")).dropna()


def frequent_sequences(bought: DataFrame, percent: int = 10) -> DataFrame:
    """``sequence, customers``: item sequences of two or more that at least ``percent`` of the customers follow.

    ``bought`` holds ``customer_id, day, item`` without NULLs; repeated rows
    change nothing. Each item of a sequence was bought on a later day than the
    one before. There is no limit on a sequence's length.
    """
    # A customer's days of one item are at most the days of the calendar.
    history = materialize(bought.groupBy("customer_id", "item").agg(F.sort_array(F.collect_set("day")).alias("days")))
    customers = history.select("customer_id").distinct().count()

    def frequent(followed: DataFrame) -> DataFrame:
        counts = followed.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers"))
        return materialize(counts.where(F.col("customers") * 100 >= percent * customers))

    followed = history.select("customer_id", F.array("item").alias("sequence"), F.col("days")[0].alias("day"))
    known = frequent(followed)
    history = materialize(lookup_join(history, known.select(F.col("sequence")[0].alias("item")), "item"))
    found = [known.limit(0)]
    while not known.isEmpty():
        followed = materialize(lookup_join(followed, known.select("sequence"), "sequence"))
        later = F.get(F.filter("days", lambda d: d > F.col("day")), F.lit(0))
        followed = followed.join(history, "customer_id").select(
            "customer_id", F.concat("sequence", F.array("item")).alias("sequence"), later.alias("day")).where(F.col("day").isNotNull())
        known = frequent(followed)
        found.append(known)
    return reduce(DataFrame.unionByName, found)
