"""Documents whose word n-gram sets are alike, found by MinHash banding.

1. Every distinct n-gram set gets a MinHash signature, cut into bands. Two sets
   of the threshold's similarity agree in a band with the target probability.
2. Sets that agree in a band are candidates. Each band's members link to its
   smallest member, so a band of any size gives no more links than members, and
   connected candidates form a cluster.
3. Inside a cluster all sets are compared in full. A large cluster is cut into
   blocks and every pair of blocks is a task of its own, so no task holds the
   cluster and no pair of documents becomes a row.

Copies are folded into one set before the shuffle and counted, not expanded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm import words as W
from stockroom.llm.components import components
from stockroom.operators.keys import materialize

# Sets in one block of a cluster; a task compares two blocks.
BLOCK = 256
# Columns of the membership matrix that are multiplied at once.
_COLUMNS = 8192


def choose_bands(threshold: float, recall: float, most: int = 256) -> tuple[int, int]:
    """Bands and rows that find a pair of the threshold's similarity with probability ``recall``.

    More rows a band mean fewer false candidates but more bands; the choice is
    the most rows whose signature has at most ``most`` hashes.
    """
    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log1p(-threshold**rows))

    rows = 1
    while bands(rows + 1) * (rows + 1) <= most:
        rows += 1
    return bands(rows), rows


def _sets(texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text, sorted, and where each text's begin.

    A text of fewer than ``n`` words has one n-gram, of all its words.
    """
    words = W.split_words(texts)
    hashes = W.word_hashes(words)
    number, grams = W.window_hashes(hashes, words, n)
    text = np.searchsorted(words.first, number, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    whole = np.array([W.mix(np.array([int("".join(f"{h:016x}" for h in hashes[words.first[i]:words.first[i + 1]]), 16) % ((1 << 64) - 59)], np.uint64))[0]
                      for i in short], dtype=np.uint64)
    text, grams = np.concatenate([text, short]), np.concatenate([grams, whole])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    text, grams = text[fresh], grams[fresh]
    return grams, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _nodes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each (non-empty) set; equal sets are copies."""
    full = first[:-1] < first[1:]
    out = np.zeros(len(full), dtype=np.uint64)
    if full.any():
        out[full] = W.mix(np.add.reduceat(W.mix(grams ^ np.uint64(0x5851F42D4C957F2D)), first[:-1][full])) ^ np.diff(first)[full].astype(np.uint64)
    return out


def _signatures(batches, n: int, bands: int, rows: int):
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for table in W.slices(batch, "text", 1 << 20):
            grams, first = _sets(table.column("text"), n)
            full = np.flatnonzero(first[:-1] < first[1:])
            marks = np.zeros((len(full), bands), dtype=np.uint64)
            if len(full):
                scratch = np.empty_like(grams)
                for k, factor in enumerate(factors):
                    np.multiply(grams, factor, out=scratch)
                    least = np.minimum.reduceat(scratch >> np.uint64(20), first[full])
                    marks[:, k // rows] = W.mix(marks[:, k // rows] + least + np.uint64(k // rows))
            nodes = _nodes(grams, first)[full].view(np.int64)
            flat = pa.array(marks.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [table.column("id").take(pa.array(full)), table.column("tag").take(pa.array(full)), pa.array(nodes),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands, dtype=np.int32)), flat)],
                names=["id", "tag", "node", "bands"])


def _with_nodes(batches, n: int):
    """The n-gram sets of documents that stand for their node."""
    for batch in batches:
        for table in W.slices(batch, "text", 1 << 20):
            grams, first = _sets(table.column("text"), n)
            right = np.flatnonzero(_nodes(grams, first).view(np.int64) == np.asarray(table.column("node")))
            yield pa.RecordBatch.from_arrays(
                [table.column("node").take(pa.array(right)),
                 pa.array([grams[first[i]:first[i + 1]].tobytes() for i in right], pa.binary())],
                names=["node", "grams"])


def _alike(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, by multiplying blocks of the membership matrix."""
    size = np.array([len(s) for s in sets])
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    fresh = np.concatenate([[True], grams[1:] != grams[:-1]])
    column = np.cumsum(fresh) - 1
    common = np.diff(np.flatnonzero(fresh), append=len(grams))[column] > 1
    column, owner = column[common], owner[common]
    column = np.cumsum(np.concatenate([[0], np.diff(column) > 0])) if len(column) else column
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        low, high = np.searchsorted(column, [at, at + _COLUMNS])
        member = np.zeros((len(sets), int(column[high - 1]) - at + 1), dtype=np.float32)
        member[owner[low:high], column[low:high] - at] = 1
        shared += member @ member.T
    union = size[:, None] + size[None, :] - shared
    alike = shared >= threshold * union - 1e-3  # counts are whole, so this only absorbs rounding
    np.fill_diagonal(alike, False)
    return alike


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links of each set in a pair of blocks, and the smallest set that it is connected with there."""
    left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
    node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
    alike = _alike([np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()], threshold)
    if left != right:
        alike &= block[:, None] != block[None, :]
    links = alike @ copies
    label = np.unique(node, return_inverse=True)[1]
    while True:
        lower = np.minimum(label, np.where(alike, label[None, :], len(node)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    return pa.table({"node": node, "links": links.astype(np.int64), "least": np.sort(node)[label]})


def _members(docs: DataFrame, id_col: str, text_col: str, n: int, threshold: float, recall: float) -> DataFrame:
    """``id, tag, component, class_id, n_links`` of every row; ``tag`` is a hash of its text, and rows without words have no component."""
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("tag", F.xxhash64("text"))
    signed = materialize(texts.mapInArrow(lambda b: _signatures(b, n, bands, rows), "id long, tag long, node long, bands array<long>"))
    sets = signed.groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))

    marks = sets.select("node", F.explode("bands").alias("band"))
    shared = marks.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = components(marks.join(shared, "band").select(F.col("first").alias("u"), F.col("node").alias("v")))

    sizes = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = candidates.join(sizes, "component").join(sets.select("node", "id", "copies"), "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    grams = texts.join(members.select("id", "node"), texts["id"].eqNullSafe(members["id"])).select(
        "node", "text").mapInArrow(lambda b: _with_nodes(b, n), "node long, grams binary").dropDuplicates(["node"])
    # Block b meets every block, itself included: as the left one up to it, as the right one from it.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = members.join(grams, "node").select("component", "node", "copies", "block", "grams", other).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "node", "copies", "block", "grams")
    compared = materialize(pairs.groupBy("component", "left", "right").applyInArrow(
        lambda table: _compare(table, threshold), "node long, links long, least long"))

    classes = components(compared.select(F.col("least").alias("u"), F.col("node").alias("v")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = sets.select("node", "id", "copies").join(links, "node", "left").join(classes, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    heads = named.groupBy("component").agg(F.min("id").alias("class_id"))
    known = signed.select("id", "tag", "node").join(named.join(heads, "component").select("node", "component", "class_id", "n_links"), "node").drop("node")
    bare = texts.where(~F.col("text").rlike(r"[^ \t-\r]")).select(
        "id", "tag", F.lit(None).cast("long").alias("component"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return known.unionByName(bare)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of ``n``
    consecutive words is at least ``threshold``; ``n_links`` counts the other
    documents linked to this one, copies included. Linked documents share a
    class, named by its smallest id. ``recall`` is the chance that banding
    finds a pair of exactly the threshold's similarity; closer pairs are found
    more surely, and no pair below the threshold is ever reported.

    Words are separated by ASCII white space and compared as they are. A text
    without words (or NULL) is alike to none. Ids are integers; rows that repeat
    an id or lack one are documents of their own. Other columns are ignored.
    """
    return _members(docs, id_col, text_col, n, threshold, recall).select(F.col("id").alias(id_col), "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                     threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``docs`` with one document of each class of :func:`near_duplicates`, that of the smallest id.

    A row without an id stays only if its whole class has none. Of rows that
    share an id one is chosen by its text, and equal rows are one document.
    """
    found = _members(docs, id_col, text_col, n, threshold, recall)
    row = F.struct(F.col("id").isNull().alias("last"), "id", "tag")
    heads = found.where("component is not null").groupBy("component").agg(F.min(row).alias("head")).select("head.id", "head.tag").unionByName(
        found.where("component is null").select("id", "tag")).distinct().select(F.col("id").alias("_head"), F.col("tag").alias("_tag"))
    tagged = docs.withColumn("_text", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    kept = tagged.join(heads, F.col(id_col).cast("long").eqNullSafe(F.col("_head")) & (F.col("_text") == F.col("_tag")), "left_semi")
    return kept.dropDuplicates([id_col, "_text"]).drop("_text")
