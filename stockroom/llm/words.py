"""Words of whole Arrow text columns as numpy arrays, and hashes over runs of words.

A word is a run of bytes other than space and the ASCII control characters 9
to 13. All functions work on the UTF-8 bytes of many texts at once, so a task
spends a few nanoseconds per byte instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[SPACE, *range(9, 14)]] = False

# Texts are handled in slices of about this many bytes (a longer text is a slice of its own).
SLICE_BYTES = 4 << 20
# Hashes are computed over pieces of this many bytes at least, which keeps the tables in cache.
_PIECE_BYTES = 1 << 19

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def extended(df: DataFrame, **columns: str) -> T.StructType:
    """The schema of ``df`` with more columns, given as name and type."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, T.StructType.fromDDL(f"x {kind}")[0].dataType) for name, kind in columns.items())])


class Words(NamedTuple):
    """Words of several texts: ``start`` and ``end`` are byte positions in ``data``, and the
    words of text ``i`` are those numbered ``first[i]`` to ``first[i + 1] - 1``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def place_in_text(self) -> np.ndarray:
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], self.counts)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(table: pa.RecordBatch | pa.Table, column: str, size: int = SLICE_BYTES) -> Iterator:
    """Cut a table into consecutive parts whose ``column`` holds about ``size`` bytes of text."""
    _, offsets = text_bytes(table.column(column))
    at = 0
    while at < table.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), table.num_rows)
        yield table.slice(at, end - at)
        at = end


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = text_bytes(texts)
    inside = _IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    stops[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of them."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _PIECE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    out = np.empty(len(words.start), dtype=np.uint64)
    at = 0
    while at < len(out):
        origin = words.start[at]
        stop = max(int(np.searchsorted(words.end, origin + _PIECE_BYTES, side="right")), at + 1)
        start, end = words.start[at:stop] - origin, words.end[at:stop] - origin
        power, inverse = _power_tables(int(end[-1]) + 1)
        total = np.zeros(int(end[-1]) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[words.data[origin:origin + end[-1]]] * power[:end[-1]], out=total[1:])
        out[at:stop] = (total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64)
        at = stop
    return mix(out)


def window_hashes(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that begin a window of ``size`` words of one text, and the windows' hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        total *= _STEP
        total += hashes[k:k + len(total)]
    left = np.repeat(words.first[1:], words.counts)[:len(total)] - np.arange(len(total))
    start = np.flatnonzero(left >= size)
    return start, mix(total[start])


def join_kept(words: Words, kept: np.ndarray) -> pa.Array:
    """The texts rebuilt from the words marked in ``kept``, joined by one space."""
    n = len(words.first) - 1
    number = np.flatnonzero(kept)
    text = np.searchsorted(words.first, number, side="right") - 1
    last = np.ones(len(number), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    edge = np.zeros(len(words.data) + 2, dtype=np.int8)
    edge[words.start[number]] += 1
    # A word's separator is the white space byte behind it; the last word of a text has none.
    np.subtract.at(edge, words.end[number] + ~last, 1)
    take = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    data = np.where(_IN_WORD[words.data], words.data, np.uint8(SPACE))[take]
    length = np.concatenate([[0], np.cumsum(take, dtype=np.int64)])
    offsets = length[words.offsets]
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
