"""Products to recommend to each customer, learned from what all customers bought.

Implicit-feedback matrix factorization gives every customer and product a vector
whose inner product predicts interest. Products that a customer bought are left
out. A score is at most the product of both vectors' lengths, so products are
looked through from the longest vector on, and a customer is done as soon as no
further product can reach the best ones found. Few customers need more than a
small share of all products, and the result is the same as that of comparing all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.joins import lookup_joins
from stockroom.operators.keys import asc_nulls_first, materialize, surrogate_key

# Customers and products that one task compares, and products in one packed row.
_CUSTOMERS, _PRODUCTS, _PACK = 1 << 16, 1 << 20, 1 << 12
# Customers looked at together, and products compared with them at first and at most.
_STEP, _FIRST, _MOST = 512, 256, 1024


def purchases(feed: DataFrame) -> DataFrame:
    """``customer_id, product_id, lines``: how many sale lines each customer has for each product."""
    both = feed.where(F.col("sale_customer_id").isNotNull() & F.col("sale_product_id").isNotNull())
    return both.groupBy(F.col("sale_customer_id").alias("customer_id"), F.col("sale_product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("lines"))


def recommend(bought: DataFrame, k: int = 10, rank: int = 8, rounds: int = 10, regularization: float = 1.0,
              confidence: float = 1.0, seed: int = 1) -> DataFrame:
    """``customer_id, rank, product_id, score``: the ``k`` products each customer is likeliest to want next.

    ``bought`` has one row per customer and product with the number of ``lines``.
    Every customer gets all products they don't own if these are fewer than ``k``.
    Equal scores are ordered by product id.
    """
    bought = materialize(bought)
    # The factorization needs ids that fit 32 bits.
    customers = surrogate_key(bought.select("customer_id").distinct(), "user", asc_nulls_first(["customer_id"])).withColumn("user", F.col("user").cast("int"))
    products = surrogate_key(bought.select("product_id").distinct(), "item", asc_nulls_first(["product_id"])).withColumn("item", F.col("item").cast("int"))
    result = "customer_id bigint, rank int, product_id bigint, score double"
    if products.isEmpty():
        return bought.sparkSession.createDataFrame([], result)
    # A product bought again says little more than one bought once.
    rated = materialize(lookup_joins(bought, [(customers, "customer_id"), (products, "product_id")]).select("user", "item", F.log1p("lines").cast("float").alias("rating")))
    model = ALS(rank=rank, maxIter=rounds, regParam=regularization, alpha=confidence, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="item", ratingCol="rating").fit(rated)

    owned = rated.groupBy("user").agg(F.collect_list("item").alias("owned"))
    wanting = owned.join(model.userFactors.withColumnRenamed("id", "user"), "user")
    scored = best_products(wanting, model.itemFactors, k, rank)
    best = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return lookup_joins(ranked, [(customers, "user"), (products, "item")]).select(
        "customer_id", "rank", "product_id", F.col("rating").cast("double").alias("score"))


def best_products(customers: DataFrame, products: DataFrame, k: int, width: int) -> DataFrame:
    """``user, item, rating``: the ``k`` products of highest inner product that each customer doesn't own.

    ``customers`` has ``user, features, owned`` and ``products`` has ``id,
    features``, with ids that fit 32 bits and ``width`` numbers in each vector.
    Groups of customers meet parts of the products, and each part gives up to ``k``.
    """
    total = products.count()
    groups, parts = -(-customers.count() // _CUSTOMERS) or 1, -(-total // _PRODUCTS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packs = products.groupBy(F.pmod("id", F.lit(parts * -(-total // (parts * _PACK)) or 1)).alias("pack")).agg(
        F.collect_list(F.struct("id", "features")).alias("products"))
    offered = packs.select(every(groups).alias("group"), F.pmod("pack", F.lit(parts)).alias("part"), "products")
    asking = customers.select(F.pmod("user", F.lit(groups)).alias("group"), every(parts).alias("part"), "user", "features", "owned")
    return asking.groupBy("group", "part").cogroup(offered.groupBy("group", "part")).applyInArrow(
        lambda a, b: _search(a, b, k, width), "user int, item int, rating float")


def _search(customers: pa.Table, packs: pa.Table, k: int, width: int) -> pa.Table:
    """The best products of a part for a group of customers."""
    vectors = lambda column: np.asarray(pc.list_flatten(column), np.float32).reshape(-1, width)
    products = pc.list_flatten(packs["products"])
    item, offered = np.asarray(pc.struct_field(products, "id")), vectors(pc.struct_field(products, "features"))
    length = np.linalg.norm(offered, axis=1)
    order = np.lexsort((item, -length))
    item, offered, length = item[order], offered[order], length[order]

    # The places of the products that each customer owns.
    owned, by_item = np.asarray(pc.list_flatten(customers["owned"])), np.argsort(item)
    owner = np.repeat(np.arange(len(customers)), np.asarray(pc.list_value_length(customers["owned"])))
    here = np.isin(owned, item)
    owner, place = owner[here], by_item[np.searchsorted(item, owned[here], sorter=by_item)]

    user, wanted, found = np.asarray(customers["user"]), vectors(customers["features"]), []
    for first in range(0, len(user), _STEP):
        own = slice(*np.searchsorted(owner, [first, first + _STEP]))
        best = _best_of(wanted[first:first + _STEP], offered, length, item, owner[own] - first, place[own], k)
        row, column = np.nonzero(_scores(best) > -np.inf)
        found.append((user[first + row], _items(best[row, column]), _scores(best[row, column])))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * 3
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int32(), pa.float32()))], names=["user", "item", "rating"])


def _best_of(wanted: np.ndarray, offered: np.ndarray, length: np.ndarray, item: np.ndarray, owner: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest keys of each wanted vector over the offered ones, which come by falling length; the least key is first."""
    reach = np.linalg.norm(wanted, axis=1) * (1 + 1e-5)  # more than rounding can add
    best = np.repeat(_keys(np.full((len(wanted), 1), -np.inf, np.float32), np.zeros(1, np.int32)), k, axis=1)
    start, size = 0, _FIRST
    while start < len(offered):
        least = _scores(best[:, 0])
        open_ = np.flatnonzero(reach * length[start] >= least)
        if not len(open_):
            break
        piece = slice(start, start + size)
        # Summed number by number, so that equal vectors have equal scores wherever they stand.
        score = np.zeros((len(open_), min(size, len(offered) - start)), np.float32)
        for a, b in zip(wanted[open_].T, np.ascontiguousarray(offered[piece].T)):
            score += a[:, None] * b
        inside = (place >= start) & (place < start + size)
        inside[inside] = np.isin(owner[inside], open_)
        score[np.searchsorted(open_, owner[inside]), place[inside] - start] = -np.inf
        better = score.max(axis=1) >= least[open_]
        keys = np.concatenate([best[open_[better]], _keys(score[better], item[piece])], axis=1)
        best[open_[better]] = np.partition(keys, -k, axis=1)[:, -k:]
        start, size = start + size, min(2 * size, _MOST)
    return best


# A key holds a score and a product in one whole number: greater for higher scores, then for smaller product numbers.

def _keys(score: np.ndarray, item: np.ndarray) -> np.ndarray:
    bits = (score + np.float32(0)).view(np.int32)  # makes -0 equal to 0
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | (0x7FFFFFFF - item.astype(np.int64))


def _scores(keys: np.ndarray) -> np.ndarray:
    bits = (keys >> 32).astype(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).view(np.float32)


def _items(keys: np.ndarray) -> np.ndarray:
    return (0x7FFFFFFF - (keys & 0xFFFFFFFF)).astype(np.int32)
