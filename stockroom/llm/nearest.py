"""Exact search for the k largest inner products, as a join over Voronoi cells.

1. A few vectors serve as pivots, and every vector belongs to the cell of its
   nearest pivot. Vectors of a cell are packed into rows of many.
2. Summaries of the cells (their nearest vectors' distances from the pivot)
   give each query a score that its k-th result reaches in any case. With it,
   a query needs from a cell only vectors at least so far from the pivot.
3. Queries of neighbouring cells form groups of bounded size. Each group
   receives the packs that one of its queries may need, in several parts, and
   each part finds its best vectors, which are then merged.

A query q and a vector v of a cell with pivot p satisfy
``|q·v - q·p| <= |q| |v - p|``, which yields both bounds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.vectors import from_bytes, to_bytes, usable, whole_numbers, widest
from stockroom.operators.keys import materialize

# Vectors in one packed row, queries in one group, and vectors that one task compares with a group.
PACK, GROUP, PART = 4096, 8192, 65536
_STEP = 512  # vectors compared at once
MOST = 1 << 28  # largest component, so that scores fit 64 bits
_PACKED = "query boolean, cell int, far double, nearest array<double>, n long, bytes int, ids binary, vectors binary"


class Cells(NamedTuple):
    """Pivots, and in each cell the distances of the vectors nearest to its pivot."""

    pivots: np.ndarray
    cell: np.ndarray
    distance: np.ndarray

    def least_scores(self, queries: np.ndarray, k: int) -> np.ndarray:
        """A score that at least ``k`` other vectors reach, for every query."""
        if len(self.cell) <= k:
            return np.full(len(queries), -np.inf)
        length = np.linalg.norm(queries, axis=1)[:, None]
        sure = (queries @ self.pivots.T)[:, self.cell] - length * self.distance
        # The query itself may be among them, so one more is needed.
        return _lower(np.partition(sure, -k - 1, axis=1)[:, -k - 1])


def _lower(scores: np.ndarray) -> np.ndarray:
    """Scores reduced by more than rounding can add."""
    return scores - 1e-9 * np.abs(scores) - 1e-6


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _pack(batches, pivots: np.ndarray, scale: int, k: int):
    """Packed rows of each cell's vectors by rising distance from the pivot, and of its queries."""
    def rows(query, cell, ids, distance, vectors):
        order = np.lexsort((distance, cell))
        cuts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], len(order)]):
            for at in range(start, stop, PACK):
                own = order[at:min(at + PACK, stop)]
                size, data = to_bytes(vectors[own])
                yield (query, int(cell[own[0]]), float(distance[own[-1]]), distance[own[:k + 1]].tolist(), len(own), size, ids[own].astype("<i8").tobytes(), data)

    for batch in batches:
        vectors = whole_numbers(batch.column("vector"), scale, pivots.shape[1], MOST)
        ids, asks = batch.column("id").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
        away = _distances(vectors.astype(np.float64), pivots)
        cell = away.argmin(axis=1)
        distance = away[np.arange(len(away)), cell]
        found = [*rows(False, cell, ids, distance, vectors), *rows(True, *(x[asks] for x in (cell, ids, distance, vectors)))]
        yield _to_batch(found, _PACKED)


def _to_batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    fields = [field.split() for field in ddl.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _reach(batches, cells: Cells, k: int):
    """Packed queries with the least distance from each pivot at which a vector can be a result."""
    for batch in batches:
        rows = []
        for cell, n, size, ids, data in zip(*(batch.column(c).to_pylist() for c in ("cell", "n", "bytes", "ids", "vectors"))):
            queries = from_bytes(size, data, cells.pivots.shape[1]).astype(np.float64)
            length = np.maximum(np.linalg.norm(queries, axis=1), 1e-12)[:, None]
            missing = cells.least_scores(queries, k)[:, None] - queries @ cells.pivots.T
            # A zero query scores 0 everywhere and needs all vectors.
            needed = np.where(length > 1e-9, missing / length, -np.inf).min(axis=0)
            rows.append((cell, n, size, ids, data, (needed - 1e-6).tolist()))
        yield _to_batch(rows, "cell int, n long, bytes int, ids binary, vectors binary, reach array<double>")


def query_groups(sizes: dict[int, int], pivots: np.ndarray) -> dict[int, tuple[int, int]]:
    """For each cell with queries its first group and number of groups: large cells have several, small neighbours share one."""
    out, group, held, at = {}, 0, 0, None
    left = dict(sizes)
    while left:
        at = min(left, key=lambda c: (0.0 if at is None else float(((pivots[c] - pivots[at])**2).sum()), c))
        n = left.pop(at)
        if held and held + n > GROUP:
            group, held = group + 1, 0
        parts = -(-n // GROUP)
        out[at] = (group, parts)
        group, held = (group + parts, 0) if parts > 1 else (group, held + n)
    return out


def _solve(queries: pa.Table, packs: pa.Table, cells: Cells, k: int) -> pa.Table:
    """The ``k`` best vectors of the packs for every query of a group."""
    width = cells.pivots.shape[1]
    unpack = lambda t, i: (np.frombuffer(t["ids"][i].as_py(), "<i8"), from_bytes(t["bytes"][i].as_py(), t["vectors"][i].as_py(), width))
    out = [np.zeros(0, np.int64)] * 3
    if queries.num_rows and packs.num_rows:
        ids, own = (np.concatenate(x) for x in zip(*(unpack(queries, i) for i in range(queries.num_rows))))
        exact = own.astype(np.float64)
        at_pivot, length, least = exact @ cells.pivots.T, np.linalg.norm(exact, axis=1), cells.least_scores(exact, k)
        best = [out]

        def fold() -> None:
            """Keep the best of each query, whose last one is what further vectors must reach."""
            query, score, found = (np.concatenate(x) for x in zip(*best))
            order = np.lexsort((found, -score, query))
            query, score, found = query[order], score[order], found[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == k - 1
            least[query[last]] = np.maximum(least[query[last]], score[last])
            best[:] = [[x[place < k] for x in (query, score, found)]]

        for i in range(packs.num_rows):
            known, vectors = unpack(packs, i)
            near = np.flatnonzero(at_pivot[:, packs["cell"][i].as_py()] + length * packs["far"][i].as_py() + 1e-6 >= _lower(least))
            # The narrowest kind of number that holds all scores exactly.
            bound = width * float(np.abs(own).max(initial=0)) * float(np.abs(vectors).max(initial=0))
            kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
            asked = own[near].astype(kind)
            for at in range(0, len(known), _STEP):
                score = asked @ vectors[at:at + _STEP].T.astype(kind)
                if score.shape[1] > k + 1:
                    reach = score >= least[near][:, None]
                    if reach.sum() > 4 * k * len(near):  # few scores are known yet, so this piece alone gives a bound
                        least[near] = np.maximum(least[near], np.partition(score, -k - 1, axis=1)[:, -k - 1])
                query, found = np.nonzero(score >= least[near][:, None])
                other = ids[near[query]] != known[at + found]
                best.append([near[query[other]], score[query[other], found[other]].astype(np.int64), known[at + found[other]]])
                if sum(len(x[0]) for x in best) > 4 * k * len(ids):
                    fold()
        fold()
        out = [ids[best[0][0]], best[0][2], best[0][1]]
    return pa.table(dict(zip(("query_id", "id", "score"), out)))


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, pivots: int = 64,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id_col>, score``: for each row that ``queries`` marks, the ``k`` other rows of highest inner product.

    Components become ``floor(scale * x)`` first, so scores are exact whole
    numbers; ties go to the smaller id. ``pivots`` bounds the rows sampled as
    pivots; they only affect speed. Vectors that are NULL or hold a NULL or
    non-finite component take no part, nor do rows without an id. A shorter
    vector ends in zeros. Components beyond 2**28 after scaling count as that.
    Rows that repeat the query's id are no results of it; other repeated rows
    are results of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    result = f"query_id long, rank int, `{id_col}` long, score long"
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("query"), F.col(vector_col).cast("array<double>").alias("vector"))
    chosen = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()
    if not chosen.num_rows:
        return spark.createDataFrame([], result)
    centres = np.unique(whole_numbers(chosen["vector"].combine_chunks(), scale, widest(rows, "vector"), MOST), axis=0).astype(np.float64)
    packed = materialize(rows.mapInArrow(lambda b: _pack(b, centres, scale, k), _PACKED))
    data, asked = packed.where("not query"), packed.where("query")

    # Both summaries hold a few numbers for each pivot.
    nearest = data.select("cell", F.explode("nearest").alias("distance")).withColumn(
        "_place", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))).where(F.col("_place") <= k + 1).toArrow()
    cells = Cells(centres, nearest["cell"].to_numpy(), nearest["distance"].to_numpy())
    sizes = {r["cell"]: r["n"] for r in asked.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    groups = query_groups(sizes, centres)
    if not groups:
        return spark.createDataFrame([], result)
    n_groups = max(first + parts for first, parts in groups.values())
    total = data.agg(F.sum("n")).first()[0]
    parts = max(-(-total // PART), -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_groups))

    named = spark.createDataFrame([(c, *g) for c, g in groups.items()], "cell int, first int, splits int")
    asked = materialize(asked.mapInArrow(lambda b: _reach(b, cells, k), "cell int, n long, bytes int, ids binary, vectors binary, reach array<double>").join(
        F.broadcast(named), "cell").select((F.col("first") + F.pmod(F.xxhash64("ids"), F.col("splits"))).cast("int").alias("group"), "bytes", "ids", "vectors", "reach"))
    needs = asked.select("group", F.posexplode("reach").alias("cell", "reach")).groupBy("group", "cell").agg(F.min("reach").alias("reach"))
    sent = data.join(needs, "cell").where("far >= reach").select(
        F.col("group").alias("target"), F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"), "cell", "far", "bytes", "ids", "vectors")
    spread = asked.select("group", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "bytes", "ids", "vectors")
    found = spread.groupBy("group", "part").cogroup(sent.groupBy("target", "part")).applyInArrow(
        lambda a, b: _solve(a, b, cells, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
