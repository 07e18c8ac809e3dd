"""Packed postings: many (document, position, hash) entries in a few shuffle rows.

A shuffle row per word window would cost tens of bytes each. Here a task packs
the entries bound for one bucket into one row of binary columns: documents as
differences, positions as gaps, hashes cut to the width that the step needs.
A document is known by its id and a checksum of its text, so rows that repeat
an id with another text stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "bucket int, ids binary, tags binary, counts binary, gaps binary, hashes binary"
ARROW_SCHEMA = pa.schema([("bucket", pa.int32())] + [(c, pa.binary()) for c in ("ids", "tags", "counts", "gaps", "hashes")])

# Documents without an id come after all others.
NO_ID = (1 << 63) - 1
# Bytes of text that one bucket or part stands for, which bounds what a task holds in memory.
PART_BYTES = 8 << 20


class Postings(NamedTuple):
    """Entries in document order. ``hashes`` is empty for entries that carry none."""

    ids: np.ndarray
    tags: np.ndarray
    places: np.ndarray
    hashes: np.ndarray


def part_count(texts: DataFrame, column: str) -> int:
    """How many parts keep each below ``PART_BYTES`` of text; odd, so that even ids spread too."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-size // PART_BYTES)) | 1


def part_of(ids: np.ndarray, tags: np.ndarray, parts: int) -> np.ndarray:
    return ((ids ^ tags) % parts).astype(np.int32)


def add_part(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """``part, id, tag, text`` of documents, with ``part`` as :func:`part_of` gives it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.crc32(text.cast("binary")).alias("tag"), text.alias("text"))
    return keyed.select(
        F.pmod(F.coalesce("id", F.lit(NO_ID)).bitwiseXOR(F.col("tag")), F.lit(parts)).cast("int").alias("part"), "id", "tag", "text")


def _row(bucket: int, ids, tags, places, hashes) -> tuple:
    head = np.ones(len(ids), dtype=bool)
    head[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
    first = np.flatnonzero(head)
    gaps = np.diff(places, prepend=0)
    gaps[first] = places[first]
    gaps = gaps.astype(np.uint16 if gaps.max() < 1 << 16 else np.uint32)
    with np.errstate(over="ignore"):
        steps = np.diff(ids[first], prepend=np.int64(0))
    counts = np.diff(first, append=len(ids)).astype(np.uint32)
    return (bucket, steps.tobytes(), tags[first].astype(np.uint32).tobytes(), counts.tobytes(), gaps.tobytes(), hashes.tobytes())


def pack(bucket: np.ndarray, entries: Postings) -> Iterator[tuple]:
    """One row per bucket. ``entries`` must be in document order with rising places."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    ids, tags, places = (x[order] for x in entries[:3])
    hashes = entries.hashes[order] if len(entries.hashes) else entries.hashes
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)) if len(bucket) else []
    for start, stop in zip(cuts, [*cuts[1:], len(bucket)]):
        yield _row(int(bucket[start]), ids[start:stop], tags[start:stop], places[start:stop], hashes[start:stop])


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def unpack(table: pa.Table, hash_type: type) -> tuple[Postings, Postings]:
    """The entries with and those without a hash of all rows of a table."""
    found: tuple[list, list] = ([], [])
    for ids, tags, counts, gaps, hashes in zip(*(table.column(c).to_pylist() for c in SCHEMA_COLUMNS)):
        counts = np.frombuffer(counts, np.uint32)
        n = int(counts.sum())
        gaps = np.frombuffer(gaps, np.uint16 if len(gaps) == 2 * n else np.uint32).astype(np.int64)
        total = np.cumsum(gaps)
        first = np.cumsum(counts) - counts
        places = total - np.repeat(total[first] - gaps[first], counts)
        with np.errstate(over="ignore"):
            ids = np.cumsum(np.frombuffer(ids, np.int64))
        found[not hashes].append((np.repeat(ids, counts), np.repeat(np.frombuffer(tags, np.uint32), counts).astype(np.int64), places, np.frombuffer(hashes, hash_type)))
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, hash_type),)
    return tuple(Postings(*(np.concatenate(x) for x in zip(*rows))) if rows else Postings(*none) for rows in found)


SCHEMA_COLUMNS = ARROW_SCHEMA.names[1:]
