"""Product quantization: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's method on whole numbers, so results are
exact and don't depend on how rows are distributed. Each task arranges its
vectors in cover trees, a tree per part, once. A tree keeps the vectors of every
subtree next to each other, so cumulative sums give the sum of any subtree. In a
round, a subtree goes to one entry as a whole if the triangle inequality shows
that no other entry can be nearer to any of its vectors; only the others are
taken apart, down to exact comparisons of single vectors. Spark adds up the sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm import words as W
from stockroom.llm.vectors import from_bytes, to_bytes, usable, whole_numbers, widest
from stockroom.operators.keys import materialize

# Vectors in one tree, and the largest component, so that squared distances are exact.
TREE = 1024
MOST = 1 << 23


class Tree(NamedTuple):
    """A cover tree over points in an order that keeps subtrees together.

    Node ``i`` holds the points from ``start[i]`` to before ``stop[i]``, all
    within ``radius[i]`` of the first of them. Its children are the nodes from
    ``child[i]`` to before ``child[i + 1]``.
    """

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices of whole numbers, exact below 2**53."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def cover_tree(points: np.ndarray) -> Tree:
    """Cut each node into balls of half its radius around points that lie further apart than that."""
    away = np.sqrt(squares(points, points))
    order = np.arange(len(points))
    nodes = [(0, len(points), float(away[0].max()))]
    child, at = [], 0
    while at < len(nodes):
        start, stop, radius = nodes[at]
        child.append(len(nodes))
        at += 1
        if radius == 0:
            continue
        left, parts = order[start:stop], []
        while len(left):
            distance = away[left[0], left]
            near = distance <= radius / 2
            parts.append(left[near])
            nodes.append((start, start + len(parts[-1]), float(distance[near].max())))
            start += len(parts[-1])
            left = left[~near]
        order[stop - sum(map(len, parts)):stop] = np.concatenate(parts)
    start, stop, radius = (np.array(x) for x in zip(*nodes))
    return Tree(order, start, stop, radius, np.array([*child, len(nodes)]))


def assign(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of points (in tree order) with the same nearest entry: their first point, the point behind them, and the entry."""
    found, nodes = [], np.zeros(1, np.int64)
    while len(nodes):
        square = squares(points[tree.start[nodes]], entries)
        nearest = square.argmin(axis=1)
        row = np.arange(len(nodes))
        best = np.sqrt(square[row, nearest])
        square[row, nearest] = np.inf
        # No point of the node can be as near to another entry; the margin is more than rounding.
        sure = best + 2 * tree.radius[nodes] + 1e-6 * (1 + best) < np.sqrt(square.min(axis=1))
        sure |= tree.radius[nodes] == 0
        found.append((tree.start[nodes[sure]], tree.stop[nodes[sure]], nearest[sure]))
        open_ = nodes[~sure]
        count = tree.child[open_ + 1] - tree.child[open_]
        nodes = np.repeat(tree.child[open_] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return tuple(np.concatenate(x) for x in zip(*found))


_TREE = "bytes int, points binary, tree array<binary>"


def _plant(batches, rest: list[str], names: list[str], scale: int, width: int, parts: int):
    """Rows of up to ``TREE`` vectors with a tree for each part."""
    for batch in batches:
        for at in range(0, batch.num_rows, TREE):
            table = batch.slice(at, TREE)
            whole = whole_numbers(table.column("_vector"), scale, width, MOST)
            size, data = to_bytes(whole)
            trees = []
            for part in np.split(whole, parts, axis=1):
                tree = cover_tree(part)
                trees += [tree.order.astype("<i4").tobytes(), tree.start.astype("<i4").tobytes(), tree.stop.astype("<i4").tobytes(),
                          tree.radius.astype("<f8").tobytes(), tree.child.astype("<i4").tobytes()]
            ends = pa.array([0, table.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([*(pa.ListArray.from_arrays(ends, table.column(c)) for c in rest),
                                              pa.array([size], pa.int32()), pa.array([data], pa.binary()), pa.array([trees], pa.list_(pa.binary()))], names=names)


def _planted(batch, width: int, parts: int):
    """The vectors of each row of a batch, cut into parts, with the parts' trees."""
    for size, data, trees in zip(*(batch.column(c).to_pylist() for c in ("bytes", "points", "tree"))):
        kinds = ("<i4", "<i4", "<i4", "<f8", "<i4")
        yield [(points, Tree(*(np.frombuffer(x, kind) for x, kind in zip(trees[5 * i:5 * i + 5], kinds))))
               for i, points in enumerate(np.split(from_bytes(size, data, width).astype(np.int64), parts, axis=1))]


def _sum_entries(batches, codebooks: np.ndarray, names: list[str]):
    """For each part and entry, how many of a task's vectors are nearest to it and the sum of their components."""
    parts, entries, size = codebooks.shape
    total = np.zeros((parts, entries, size + 1), np.int64)
    for batch in batches:
        for row in _planted(batch, parts * size, parts):
            for part, (points, tree) in enumerate(row):
                points = points[tree.order]
                start, stop, entry = assign(tree, points, codebooks[part])
                sums = np.zeros((len(points) + 1, size + 1), np.int64)
                np.cumsum(np.column_stack([np.ones(len(points), np.int64), points]), axis=0, out=sums[1:])
                np.add.at(total[part], entry, sums[stop] - sums[start])
    part, entry = (x.ravel() for x in np.indices((parts, entries)))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part.astype(np.int32), entry.astype(np.int32), *total.reshape(-1, size + 1).T)], names=names)


def _encode(batches, codebooks: np.ndarray, rest: list[str], names: list[str]):
    parts, _, size = codebooks.shape
    for batch in batches:
        for i, row in enumerate(_planted(batch, parts * size, parts)):
            codes = np.empty((len(row[0][0]), parts), np.int32)
            error = np.zeros(len(codes), np.int64)
            for part, (points, tree) in enumerate(row):
                start, stop, entry = assign(tree, points[tree.order], codebooks[part])
                order = np.argsort(start)
                codes[tree.order, part] = np.repeat(entry[order], (stop - start)[order])
                error += ((points - codebooks[part][codes[:, part]])**2).sum(axis=1)
            ends = pa.array(np.arange(0, codes.size + 1, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[i].values for c in rest), pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)], names=names)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` and ``error`` in place of the vector, and the codebooks (part, entry, component).

    Components become ``floor(scale * x)`` first. A vector is cut into ``parts``
    equal parts. Codebooks begin with the vectors of the ``entries`` smallest
    ids. Each of ``rounds`` rounds finds every part's nearest entry (ties: the
    first) and moves each entry to the mean of its parts, rounded down; an entry
    without parts stays. ``codes`` are the nearest entries after that, and
    ``error`` is the squared distance from them, summed over parts.

    Rows whose vector is NULL or holds a NULL or non-finite component are left
    out. A vector shorter than the longest, or whose length isn't a multiple of
    ``parts``, ends in zeros. Components beyond 2**23 after scaling count as
    that. Repeated rows stay, and columns named as the results are replaced.
    """
    rest = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    rows = vectors.where(usable(F.col(vector_col))).select(*rest, F.col(vector_col).cast("array<double>").alias("_vector"))
    width = -(-max(widest(rows, "_vector"), 1) // parts) * parts
    first = rows.select(id_col, "_vector").orderBy(F.col(id_col).asc_nulls_last(), "_vector").limit(entries).toArrow()
    schema = W.extended(rows.drop("_vector"), codes="array<int>", error="long")
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, width // parts), np.int64)
    codebooks = np.stack(np.split(whole_numbers(first["_vector"].combine_chunks(), scale, width, MOST), parts, axis=1))

    lists = ", ".join([*(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in schema.fields[:-2]), _TREE])
    planted = materialize(rows.mapInArrow(lambda b, names=[*rest, "bytes", "points", "tree"]: _plant(b, rest, names, scale, width, parts), lists))
    columns = ["n", *(f"s{i}" for i in range(width // parts))]
    for _ in range(rounds):
        sums = planted.select("bytes", "points", "tree").mapInArrow(
            lambda b, now=codebooks: _sum_entries(b, now, ["part", "entry", *columns]), "part int, entry int, " + ", ".join(f"{c} long" for c in columns))
        # One row for each part and entry.
        total = sums.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in columns)).orderBy("part", "entry").toArrow()
        total = np.column_stack([total[c].to_numpy() for c in columns]).reshape(parts, -1, len(columns))
        count = total[:, :, :1]
        codebooks = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)
    return planted.mapInArrow(lambda b, now=codebooks: _encode(b, now, rest, schema.names), schema), codebooks
