"""BPE encoding that reuses chunks, and decoding.

A rolling hash over the last bytes of a text decides where chunks end, so a
passage shared by many documents falls into the same chunks wherever it stands.
A worker encodes each chunk once and remembers its tokens for all later texts.

A chunk may end inside a word, where the tokens of both sides would be wrong.
Such a join is repaired by encoding anew from the white space before it to the
white space behind it. There both sides agree with the whole text, because the
tokenizer never merges across white space. Inside new chunks, each distinct
word is encoded once for the same reason.

Results equal the tokenizer's own on the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pyspark.sql import DataFrame

from stockroom.llm import words as W

_REACH = 8  # bytes that the rolling hash covers
_CHUNK_BITS = 8  # a chunk ends after about two to this power bytes
# Chunks or words and their tokens that a worker remembers before it starts anew.
_MOST_CHUNK_TOKENS = 4_000_000
_MOST_WORD_TOKENS = 3_000_000
_WORDS_AT_ONCE = 5000  # the tokenizer's own results take some hundred bytes a word


class Runs:
    """Many short runs of numbers, one behind the other."""

    def __init__(self, values: np.ndarray, first: np.ndarray):
        self.values, self.first = values, first

    def take(self, which: np.ndarray) -> Runs:
        """The runs with these numbers, in this order."""
        length = np.diff(self.first)[which]
        first = np.concatenate([[0], np.cumsum(length)])
        return Runs(self.values[np.arange(first[-1]) + np.repeat(self.first[which] - first[:-1], length)], first)

    def join(self, first: np.ndarray) -> Runs:
        """Runs merged: the new run ``i`` is made of those from ``first[i]`` to before ``first[i + 1]``."""
        return Runs(self.values, self.first[first])


class Memory:
    """Token ids by 64-bit key, forgotten all at once when they pass ``most`` keys and tokens."""

    def __init__(self, most: int):
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.order = np.zeros(0, np.int64)
        self.runs = Runs(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def get(self, keys: np.ndarray, encode: Callable[[np.ndarray], Runs]) -> Runs:
        """The tokens of every key; ``encode`` is asked once for each new one, by a place where it stands in ``keys``."""
        distinct, sample, number = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(self.runs.values) > self.most:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = at == np.searchsorted(self.keys, distinct, side="right")
        if new.any():
            runs, held = encode(sample[new]), len(self.runs.first) - 1
            known = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(known, kind="stable")
            self.order = np.concatenate([self.order, np.arange(held, held + new.sum())])[order]
            self.keys = known[order]
            self.runs = Runs(np.concatenate([self.runs.values, runs.values]), np.concatenate([self.runs.first, runs.first[1:] + self.runs.first[-1]]))
            at = np.searchsorted(self.keys, distinct)
        return self.runs.take(self.order[at][number])


class Encoder:
    """A tokenizer with the token ids of the chunks and words it has seen."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known_chunks, self.known_words = Memory(_MOST_CHUNK_TOKENS), Memory(_MOST_WORD_TOKENS)

    def _encode_words(self, words: W.Words, which: np.ndarray) -> Runs:
        length, ids = [0], [np.zeros(0, np.uint32)]
        for at in range(0, len(which), _WORDS_AT_ONCE):
            some = which[at:at + _WORDS_AT_ONCE]
            texts = [words.data[a:b].tobytes().decode() for a, b in zip(words.start[some], words.end[some])]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            length += map(len, found)
            ids.append(np.fromiter((x for run in found for x in run), np.uint32))
        return Runs(np.concatenate(ids), np.cumsum(length))

    def encode(self, texts) -> Runs:
        """Token ids of every text."""
        words = W.split_words(texts)
        hashes = W.word_hashes(words)
        chunks = chunk_starts(words)
        if not len(chunks):
            return Runs(np.zeros(0, np.uint32), np.zeros(len(words.first), np.int64))
        # A chunk is known by its words and their places.
        length = np.diff(chunks, append=len(hashes))
        place = np.arange(len(hashes)) - np.repeat(chunks, length)
        keys = W.mix(np.add.reduceat(W.mix(hashes + place.astype(np.uint64)), chunks) + length.astype(np.uint64))

        def encode_chunks(which: np.ndarray) -> Runs:
            first = np.concatenate([[0], np.cumsum(length[which])])
            inner = np.arange(first[-1]) + np.repeat(chunks[which] - first[:-1], length[which])
            return self.known_words.get(hashes[inner], lambda new: self._encode_words(words, inner[new])).join(first)

        return self.known_chunks.get(keys, encode_chunks).join(np.searchsorted(chunks, words.first))


def chunk_starts(words: W.Words) -> np.ndarray:
    """Numbers of the words that begin a chunk; a word that a boundary falls into is a chunk of its own."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    rolling = np.zeros(max(len(words.data) - _REACH + 1, 0), dtype=np.uint32)
    for k in range(_REACH):
        rolling = rolling * np.uint32(0x01000193) + words.data[k:k + len(rolling)]
    ends = np.flatnonzero((rolling * np.uint32(2654435761)) >> np.uint32(32 - _CHUNK_BITS) == 0) + _REACH
    word = np.searchsorted(words.end, ends, side="left")
    word = word[word < len(words.start)]
    cut = words.start[word] < ends[:len(word)]
    return np.unique(np.concatenate([words.first[:-1][words.counts > 0], word, word[cut] + 1]).clip(max=len(words.start)))[
        :None if not cut.any() or word[cut][-1] + 1 < len(words.start) else -1]


_encoders: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder a process, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).

    ``tokenizer`` is the content of a tokenizer's JSON file, whose words must
    end at white space. Special tokens are read where a text spells them and
    added nowhere. A NULL text has no tokens. Columns named as the results are
    replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "n_tokens", "ids")]
    schema = W.extended(docs.select(rest), n_tokens="long", ids="binary")

    def run(batches):
        encoder = _encoder(tokenizer)
        for batch in batches:
            for table in W.slices(batch, text_col, 2 << 20):
                ids = encoder.encode(table.column(text_col))
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), table.num_rows, [None, pa.py_buffer(4 * ids.first), pa.py_buffer(ids.values.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [*(table.column(c) for c in rest), pa.array(np.diff(ids.first)), data.cast(pa.binary())], names=schema.names)

    return docs.select(*rest, text_col).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a column ``text``: the decoded ``ids``, special tokens included."""
    encoded = encoded.drop("text")
    schema = W.extended(encoded, text="string")

    def run(batches):
        known = _encoder(tokenizer).tokenizer
        # Without a decoder, tokens are joined by a space.
        plain = known.decoder is None
        if plain:
            tokens = [f"{known.id_to_token(i) or ''} ".encode() for i in range(known.get_vocab_size(with_added_tokens=True))]
            table = Runs(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))
        for batch in batches:
            at = 0
            while at < batch.num_rows:  # a few million tokens at once
                part = batch.slice(at, max(1, min(batch.num_rows - at, 500)))
                at += part.num_rows
                ids = [np.frombuffer(x or b"", "<u4") for x in part.column("ids").to_pylist()]
                texts = [table.take(x).values[:-1].tobytes().decode() for x in ids] if plain else known.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)
