"""Connected components of a large undirected graph.

Alternates two steps until no edge changes. In the large-star step every node
links its larger neighbours to the smallest node around it; in the small-star
step it does so with its smaller neighbours. Paths shorten by about half each
time, and the number of edges never grows, so a component with a third of all
nodes takes no more than its share of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.keys import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of ``u`` on one side to the smallest node among ``u`` and its neighbours."""
    if larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for two steps only if no edge changed (but for a clash of 64-bit hashes)."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u``, ``v``): the component is its smallest node."""
    edges = materialize(edges.select("u", "v").where("u != v").distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = materialize(_star(_star(edges, larger=True), larger=False))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
