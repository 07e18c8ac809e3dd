"""How the tokens of two tokenizers correspond: which byte ranges they share, and which pairs of ids meet there.

Both tokenizers cut a text into tokens. Where a token of each ends at the same
byte, the text falls into groups, and the tokens of a group are linked. Counting
in how many documents two ids are linked gives a table from one vocabulary to
the other, for instance to start a new model's token vectors from an old one's.

The work runs on Arrow columns. A text is cut into spans at spaces behind a
character that isn't white space, where both tokenizers surely end a token, and
a span that a task has seen before isn't aligned again. The token lists of new
spans are flattened with their parents' indices, cumulative sums of token
lengths within each span give the byte ends, and hash joins on (span, end) and
on the group find shared ends and links. Documents then gather the results of
their spans.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm import words as W
from stockroom.operators.joins import lookup_join
from stockroom.operators.keys import materialize

# Bytes of text handled at once, and spans that a task remembers before it starts anew.
_SLICE = 1 << 20
_MOST_SPANS = 350_000
_ENCODED = 2000
# A pair of ids is one number: the first tokenizer's id above these bits, the second one's in them.
_LOW = 20


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others as the characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _sums(high: np.ndarray, low: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (high, low) in rising order of ``high``, and the sum of ``n`` (by default 1) over each."""
    table = pa.table({"high": high, "low": low} | ({} if n is None else {"n": n}))
    table = table.group_by(["high", "low"], use_threads=False).aggregate([([], "count_all") if n is None else ("n", "sum")])
    order = np.argsort(table["high"].to_numpy(), kind="stable")
    return tuple(table[i].to_numpy()[order] for i in range(3))


class Side(NamedTuple):
    """Tokens of many spans behind one another: their ids, and how many each span has."""

    ids: np.ndarray
    counts: np.ndarray

    def parents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def of(self, keep: np.ndarray) -> Side:
        """The tokens of the spans marked in ``keep``; the other spans have none."""
        return Side(self.ids[np.repeat(keep, self.counts)], np.where(keep, self.counts, 0))


class Spans(NamedTuple):
    """Aligned spans: whether both tokenizers spell them, their counts, groups as text, and linked pairs."""

    spelled: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    pairs: np.ndarray
    links: np.ndarray
    first_pair: np.ndarray

    def __add__(self, other: Spans) -> Spans:
        parts = [pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x) for x in zip(self[:-1], other[:-1])]
        return Spans(*parts, np.concatenate([self.first_pair, other.first_pair[1:] + self.first_pair[-1]]))


def _flat(lists: list[list[int]]) -> Side:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return Side(np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts)


def _runs(values: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    """Consecutive runs of texts, each joined to one text."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, values), pa.scalar(separator, values.type))


class Aligner:
    """A byte-level tokenizer (the content of its JSON file) and a sentence-piece model (the content of its file)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        code = _byte_of_character()
        self.a_bytes = [bytes(code[c] for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size(with_added_tokens=True))]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # Where a piece goes on behind a word's end, only whole texts can be encoded apart.
        self.separable = not any(re.search("[^▁]▁", p) for p in names)
        self.space = self.b.piece_to_id("▁")
        self.tables = [(pa.array(t, pa.large_binary()), np.array([len(x) for x in t])) for t in (self.a_bytes, self.b_bytes)]
        self.digits = pa.array([str(i) for i in range(max(map(len, (self.a_bytes, self.b_bytes))))], pa.large_string())
        self.numbers: dict[str, int] = {}
        self.known: Spans | None = None

    def remember(self, spans: pa.Array) -> np.ndarray:
        """The numbers of distinct spans among the known ones; new ones are aligned and added."""
        if len(self.numbers) > _MOST_SPANS:
            self.numbers, self.known = {}, None
        texts = spans.to_pylist()
        new = [i for i, text in enumerate(texts) if text not in self.numbers]
        if new or self.known is None:
            more = self.align(spans.take(pa.array(new, pa.int64())))
            self.numbers.update(zip((texts[i] for i in new), range(len(self.numbers), len(self.numbers) + len(new))))
            self.known = self.known + more if self.known else more
        return np.fromiter(map(self.numbers.__getitem__, texts), np.int64, len(texts))

    def _encode(self, spans: list[str]) -> tuple[Side, Side]:
        """Tokens of texts that begin with a space, which the second tokenizer adds by itself."""
        def first(part: list[str]) -> list[list[int]]:
            return [e.ids for e in self.a.encode_batch_fast(part, add_special_tokens=False)]

        def second(part: list[str]) -> list[list[int]]:
            return [ids if ids or len(s) != 1 else [self.space] for s, ids in zip(part, self.b.encode([s[1:] for s in part], num_threads=1))]

        # The tokenizers' own results take many times the memory of the ids, so few are held at once.
        parts = [spans[i:i + _ENCODED] for i in range(0, len(spans), _ENCODED)] or [[]]
        return tuple(Side(*map(np.concatenate, zip(*(_flat(encode(part)) for part in parts)))) for encode in (first, second))

    def _spelled(self, side: Side, table: tuple[pa.Array, np.ndarray], data: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Which spans the tokens' bytes spell exactly."""
        length = np.concatenate([[0], np.cumsum(table[1][side.ids])])
        ends = np.concatenate([[0], np.cumsum(side.counts)])
        right = np.diff(length[ends]) == size
        same = side.of(right)
        if len(same.ids):
            joined = np.frombuffer(table[0].take(pa.array(same.ids)).buffers()[2], np.uint8)
            source = data[np.repeat(right, size)]
            wrong = np.flatnonzero(joined[:len(source)] != source)
            right[np.repeat(np.arange(len(size)), np.where(right, size, 0))[wrong]] = False
        return right

    def align(self, spans: pa.Array) -> Spans:
        """Align distinct spans, each of them once."""
        data, offsets = W.text_bytes(spans)
        size, n = np.diff(offsets), len(spans)
        a, b = self._encode(spans.to_pylist())
        spelled = self._spelled(a, self.tables[0], data, size) & self._spelled(b, self.tables[1], data, size)
        a, b = a.of(spelled), b.of(spelled)

        def ends(side: Side, name: str, lengths: np.ndarray) -> pa.Table:
            parent = side.parents()
            total = np.concatenate([[0], np.cumsum(lengths[side.ids])])
            first = np.cumsum(side.counts) - side.counts
            return pa.table({"span": parent, "end": total[1:] - total[first][parent], name: side.ids})

        left, right = ends(a, "a", self.tables[0][1]), ends(b, "b", self.tables[1][1])
        shared = left.select(["span", "end"]).join(right.select(["span", "end"]), ["span", "end"], join_type="inner", use_threads=False)
        # Positions in all spans' bytes rise with (span, end), so groups are numbered in order.
        place = lambda t: offsets[t["span"].to_numpy()] + t["end"].to_numpy()
        group_end = np.sort(place(shared))
        group_span = np.searchsorted(offsets, group_end, side="left") - 1
        in_group = [np.searchsorted(group_end, place(t), side="left") for t in (left, right)]

        # Repeated ids of a group are counted before the join, so a long run of one token stays small.
        folded = [pa.table(dict(zip(("group", name, f"n_{name}"), _sums(g, t[name].to_numpy())))) for g, t, name in zip(in_group, (left, right), "ab")]
        links = folded[0].join(folded[1], "group", join_type="inner", use_threads=False)
        pair_span, pairs, times = _sums(
            group_span[links["group"].to_numpy()], (links["a"].to_numpy() << _LOW) + links["b"].to_numpy(), links["n_a"].to_numpy() * links["n_b"].to_numpy())

        texts = [_runs(self.digits.take(pa.array(t[name].to_numpy())), np.bincount(g, minlength=len(group_end)), ",") for g, t, name in zip(in_group, (left, right), "ab")]
        n_groups = np.bincount(group_span, minlength=n)
        groups = _runs(pc.binary_join_element_wise(*texts, pa.scalar("|", pa.large_string())), n_groups, ";")
        return Spans(spelled, a.counts, b.counts, n_groups, groups, pairs, times, np.searchsorted(pair_span, np.arange(n + 1)))

    def documents(self, texts: pa.Array | pa.ChunkedArray) -> list[pa.Array]:
        """``n_a, n_b, n_groups, n_links, groups, pairs, links`` of each text."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), none, pc.binary_join_element_wise(none, texts, space))
        data, offsets = W.text_bytes(spaced)
        starts = span_starts(data, offsets) if self.separable else offsets[:-1][np.diff(offsets) > 0]
        spans = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        coded = spans.dictionary_encode()
        number = self.remember(coded.dictionary)
        known = self.known
        own, first = number[coded.indices.to_numpy()], np.searchsorted(starts, offsets)
        # A text with a span that either tokenizer doesn't spell has no tokens at all.
        bad = np.concatenate([[0], np.cumsum(~known.spelled[own])])
        right = np.diff(bad[first]) == 0
        count = np.where(right, np.diff(first), 0)
        own = own[np.repeat(right, np.diff(first))]
        first, n = np.concatenate([[0], np.cumsum(count)]), len(count)
        total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values[own])])[first]), pa.int64())

        doc, span, times = _sums(np.repeat(np.arange(n), count), own)
        width = np.diff(known.first_pair)[span]
        at = np.arange(width.sum()) + np.repeat(known.first_pair[span] - (np.cumsum(width) - width), width)
        doc, pairs, links = _sums(np.repeat(doc, width), known.pairs[at], known.links[at] * np.repeat(times, width))
        ends = np.searchsorted(doc, np.arange(n + 1))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (pairs, links)]
        return [total(known.n_a), total(known.n_b), total(known.n_groups),
                pa.array(np.diff(np.concatenate([[0], np.cumsum(links)])[ends]), pa.int64()),
                _runs(known.groups.take(pa.array(own)), count, ";").cast(pa.string()), *lists]


def span_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and each space behind a character that is surely not white space."""
    before = np.concatenate([np.zeros(3, np.uint8), data])[:len(data) + 2]  # before[i + 2] is the byte before data[i]
    last, second, third = before[2:], before[1:-1], before[:-2]
    # Characters with these first bytes may be white space (no-break, ogham, typographic and ideographic spaces).
    maybe = (second == 0xC2) | (third == 0xE1) | (third == 0xE2) | (third == 0xE3)
    begins = (data == W.SPACE) & (last > W.SPACE) & ~((last >= 0x80) & maybe)
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


_aligners: dict[int, Aligner] = {}


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_a, n_b, n_groups, n_links``, ``groups``, ``pairs`` and ``links``.

    The first tokenizer (``a``) encodes a space and the text; the second adds
    the space itself. Special tokens spelled in a text are plain text.
    ``groups`` is like ``a1,a2|b1;a3|b2,b3``: the ids of each group, in order.
    ``pairs`` holds the distinct linked pairs (id of ``a`` times 2**20 plus id of
    ``b``) and ``links`` how often each is linked. A text that is NULL or empty,
    or that either tokenizer's tokens don't spell exactly, has no tokens. Other
    columns are ignored, and repeated rows stay.
    """
    key = hash((byte_level, pieces))
    counts = ("n_a", "n_b", "n_groups", "n_links")
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = W.extended(texts.select(id_col), **dict.fromkeys(counts, "long"), groups="string", pairs="array<long>", links="array<long>")

    def run(batches):
        if key not in _aligners:
            _aligners[key] = Aligner(byte_level, pieces)
        for batch in batches:
            for table in W.slices(batch, "_text", _SLICE):
                yield pa.RecordBatch.from_arrays([table.column(0), *_aligners[key].documents(table.column(1))], names=schema.names)

    return texts.mapInArrow(run, schema)


def _count_pairs(batches):
    """In how many documents of a task each pair stands."""
    for batch in batches:
        pairs = pa.table({"pair": batch.column(0).flatten()})
        yield from pairs.group_by("pair").aggregate([([], "count_all")]).rename_columns(["pair", "docs"]).to_batches()


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``pairs`` and ``links`` but with ``n_best`` and ``count_sum``.

    A pair's count is the number of documents that link it. ``count_sum`` adds
    the counts of a document's links, and ``n_best`` counts its links whose pair
    has the highest count of its first id, ties included.
    """
    stored = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()))
    first = F.shiftright("pair", _LOW).alias("a")
    counts = materialize(stored.select("pairs").mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")))
    most = counts.groupBy(first).agg(F.max("docs").alias("most"))
    known = counts.withColumn("a", first).join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    links = stored.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))))
    sums = lookup_join(links, known, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    return stored.drop("pairs", "links").join(sums, "_row", "left").na.fill(0, ["n_best", "count_sum"]).drop("_row")
