"""Removal of passages that an earlier document already holds.

A passage is ``span`` consecutive words. A word goes if it lies in a passage
that also begins in a document with a smaller id; passages are judged on the
documents as given, not on what is left of them.

The search uses fixed-block anchors. Every document is cut into blocks of
``(span + 1) // 2`` words that don't overlap; any passage holds one whole block
of each document that contains it. Blocks are the index, and every window of a
block's length in any document is a probe. Both meet in hash buckets, which
tells where documents may share a passage. There the hits are extended: all
passages around a hit are compared by a 64-bit hash, and runs of passages found
in an earlier document merge into maximal repeats.

Tasks settle what repeats inside their own slice of documents before the
shuffle, so a passage in a third of all documents sends one entry a slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

from stockroom.llm import postings as P
from stockroom.llm import words as W

_NO_HASH = np.zeros(0, np.uint32)


def _entries(table, words: W.Words, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, tags and places of the words with these numbers."""
    ids, tags = np.asarray(table.column("id").fill_null(P.NO_ID)), np.asarray(table.column("tag"))
    text = np.searchsorted(words.first, number, side="right") - 1
    return ids[text], tags[text], number - words.first[text]


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, and where each run of equals begins."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(order) else order


def _probe(batches, span: int, parts: int):
    """Send every block-long window to its hash's bucket; those seen twice in a slice are hits at once."""
    size = (span + 1) // 2
    for batch in batches:
        rows = []
        for table in W.slices(batch, "text"):
            words = W.split_words(table.column("text"))
            number, hashes = W.window_hashes(W.word_hashes(words), words, size)
            long_enough = np.repeat(words.counts >= span, words.counts)[number]
            number, hashes = number[long_enough], hashes[long_enough]
            if not len(number):
                continue
            ids, tags, places = _entries(table, words, number)
            order, first = _groups(hashes)
            runs = np.diff(first, append=len(order))
            hit = np.zeros(len(order), dtype=bool)
            hit[order[np.repeat(runs > 1, runs)]] = True
            # One entry speaks for the slice: a block of the index if there is one.
            speaker = np.minimum.reduceat(order + len(order) * (places[order] % size > 0), first) % len(order)
            sent = ~hit
            sent[speaker] = True
            bucket = (hashes >> np.uint64(32)) % np.uint64(parts)
            rows += P.pack(bucket[sent].astype(np.int32), P.Postings(ids[sent], tags[sent], places[sent], hashes[sent].astype(np.uint32)))
            rows += P.pack(P.part_of(ids[hit], tags[hit], parts), P.Postings(ids[hit], tags[hit], places[hit], _NO_HASH))
        yield P.to_batch(rows)


def _meet(table: pa.Table, span: int, parts: int) -> pa.Table:
    """Probes that share their hash with a block of the index, sent on to their documents' parts."""
    sent, hit = P.unpack(table, np.uint32)
    order, first = _groups(sent.hashes)
    if len(order):
        runs = np.diff(first, append=len(order))
        shared = (runs > 1) & np.logical_or.reduceat(sent.places[order] % ((span + 1) // 2) == 0, first)
        keep = order[np.repeat(shared, runs)]
        keep.sort()
        hit = P.Postings(*(np.concatenate([a, b[keep]]) for a, b in zip(hit[:3], sent[:3])), _NO_HASH)
    return _to_parts(hit, parts)


def _to_parts(hit: P.Postings, parts: int) -> pa.Table:
    order = np.lexsort((hit.places, hit.tags, hit.ids))
    hit = P.Postings(*(x[order] for x in hit[:3]), _NO_HASH)
    return pa.Table.from_batches([P.to_batch(list(P.pack(P.part_of(hit.ids, hit.tags, parts), hit)))])


def _marked(docs: pa.Table, words: W.Words, hit: P.Postings) -> np.ndarray:
    """Which words of the documents begin one of the hits."""
    out = np.zeros(len(words.start) + 1, dtype=bool)
    rows: dict[tuple[int, int], list[int]] = {}
    for row, key in enumerate(zip(docs.column("id").to_pylist(), docs.column("tag").to_pylist())):
        rows.setdefault((P.NO_ID if key[0] is None else key[0], key[1]), []).append(row)
    order = np.lexsort((hit.tags, hit.ids))
    ids, tags, places = (x[order] for x in hit[:3])
    cuts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])])) if len(ids) else []
    for start, stop in zip(cuts, [*cuts[1:], len(ids)]):
        for row in rows.get((int(ids[start]), int(tags[start])), ()):  # rows repeated in full share their hits
            out[words.first[row] + places[start:stop]] = True
    return out[:-1]


def _extend(docs: pa.Table, hits: pa.Table, span: int, parts: int) -> pa.Table:
    """Send the passages around hits to their hash's bucket; repeats inside this part are settled here."""
    size, rows = (span + 1) // 2, []
    if hits.num_rows:
        words = W.split_words(docs.column("text"))
        near = np.concatenate([[0], np.cumsum(_marked(docs, words, P.unpack(hits, np.uint32)[1]))])
        number, hashes = W.window_hashes(W.word_hashes(words), words, span)
        close = near[number + span - size + 1] > near[number]
        number, hashes = number[close], hashes[close]
        if len(number):
            ids, tags, places = _entries(docs, words, number)
            order = np.lexsort((places, tags, ids))
            rows = _settle(P.Postings(ids[order], tags[order], places[order], hashes[order]), parts)
    return pa.Table.from_batches([P.to_batch(rows)])


def _settle(entries: P.Postings, parts: int) -> list[tuple]:
    """Repeats of an earlier document as hits for their parts; the earliest of each passage for its bucket."""
    order, first = _groups(entries.hashes)
    earliest = np.minimum.reduceat(entries.ids[order], first)
    repeat = np.zeros(len(order), dtype=bool)
    repeat[order] = entries.ids[order] > np.repeat(earliest, np.diff(first, append=len(order)))
    ids, tags, places = (x[repeat] for x in entries[:3])
    rows = list(P.pack(P.part_of(ids, tags, parts), P.Postings(ids, tags, places, _NO_HASH)))
    rest = P.Postings(*(x[~repeat] for x in entries))
    return rows + list(P.pack(((rest.hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), rest))


def _compare(table: pa.Table, parts: int) -> pa.Table:
    """Passages whose hash also came from an earlier document."""
    sent, hit = P.unpack(table, np.uint64)
    if len(sent.ids):
        order, first = _groups(sent.hashes)
        earliest = np.minimum.reduceat(sent.ids[order], first)
        late = order[sent.ids[order] > np.repeat(earliest, np.diff(first, append=len(order)))]
        hit = P.Postings(*(np.concatenate([a, b[late]]) for a, b in zip(hit[:3], sent[:3])), _NO_HASH)
    return _to_parts(hit, parts)


def _cut(docs: pa.Table, hits: pa.Table, span: int) -> pa.Table:
    """The documents without the words that repeated passages cover."""
    out, hit = [], P.unpack(hits, np.uint32)[1]
    for table in W.slices(docs, "text"):
        words = W.split_words(table.column("text"))
        edge = np.zeros(len(words.start) + span + 1, dtype=np.int64)
        begins = np.flatnonzero(_marked(table, words, hit))
        edge[begins] += 1
        edge[begins + span] -= 1
        kept = np.cumsum(edge)[:len(words.start)] == 0
        gone = np.concatenate([[0], np.cumsum(~kept)])
        out.append(pa.table({
            "id": table.column("id"), "n_words": words.counts.astype(np.int64),
            "n_removed": gone[words.first[1:]] - gone[words.first[:-1]],
            "text": W.join_kept(words, kept).cast(pa.string())}))
    return pa.concat_tables(out)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: documents without the passages that an earlier document holds.

    Words are runs of characters other than ASCII white space; ``text`` holds
    the kept words joined by one space. Ids are integers; a document without an
    id counts as later than all others, and documents with equal ids don't cut
    each other. A NULL text has no words. Other columns of ``docs`` are ignored.
    """
    parts = P.part_count(docs, text_col)
    texts = P.add_part(docs, id_col, text_col, parts)
    by_part = texts.groupBy("part")
    probes = texts.select("id", "tag", "text").mapInArrow(lambda batches: _probe(batches, span, parts), P.SCHEMA)
    near = probes.groupBy("bucket").applyInArrow(lambda table: _meet(table, span, parts), P.SCHEMA)
    passages = by_part.cogroup(near.groupBy("bucket")).applyInArrow(
        lambda texts, hits: _extend(texts, hits, span, parts), P.SCHEMA)
    repeats = passages.groupBy("bucket").applyInArrow(lambda table: _compare(table, parts), P.SCHEMA)
    kept = by_part.cogroup(repeats.groupBy("bucket")).applyInArrow(
        lambda texts, hits: _cut(texts, hits, span), "id long, n_words long, n_removed long, text string")
    return kept.withColumnRenamed("id", id_col)
