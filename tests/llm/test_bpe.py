"""Encoding by chunks against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockroom.llm.bpe import Encoder, decode_documents, encode_documents


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def texts():
    rng = random.Random(4)
    parts = ["the", "don't", "Größe", "ΑΣ", "éa", "́x", "日本語", "a b", " ", "<|endoftext|>", "x<|startoftext|>y", "12,5", "!!", "😀😀", "İI", "\x1c", "\x85q", "ﬁ", "average", "word", "antidisestablishmentarianism" * 5]
    out = [None, "", " ", "x", "\n\n", "a" * 5000]
    passage = " ".join(rng.choice(parts) for _ in range(200))
    for _ in range(60):
        text = "".join(rng.choice(parts) + rng.choice([" ", "", "\n", "  ", "\t"]) for _ in range(rng.randrange(300)))
        out.append(text + rng.choice(["", passage]))
    return out


def test_equals_the_tokenizer(spark, definition):
    known, rows = Tokenizer.from_str(definition), list(enumerate(texts()))
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), definition)
    found = {r.doc_id: r for r in decode_documents(encoded, definition).collect()}
    for i, text in rows:
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].text == known.decode(ids, skip_special_tokens=False)


def test_chunks_and_forgetting(definition, monkeypatch):
    import pyarrow as pa

    from stockroom.llm import bpe

    monkeypatch.setattr(bpe, "_MOST_WORD_TOKENS", 40)
    monkeypatch.setattr(bpe, "_MOST_CHUNK_TOKENS", 300)
    monkeypatch.setattr(bpe, "_CHUNK_BITS", 3)
    encoder, given = Encoder(definition), [t or "" for t in texts()]
    for at in range(0, len(given), 7):
        ids = encoder.encode(pa.array(given[at:at + 7]))
        for k, text in enumerate(given[at:at + 7]):
            assert ids.values[ids.first[k]:ids.first[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_repeated_passage_is_encoded_once(definition):
    """A passage of an earlier batch, moved and torn at its edges, adds only the chunks at its ends."""
    import pyarrow as pa

    rng = random.Random(5)
    passage = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(4000))
    encoder = Encoder(definition)
    encoder.encode(pa.array([passage]))
    before = len(encoder.known_chunks.keys)
    text = f"other words x{passage}y and more"
    ids = encoder.encode(pa.array([text]))
    assert before > 50 and len(encoder.known_chunks.keys) - before <= 4
    assert ids.values.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string, ids int")
    assert decode_documents(encode_documents(docs, definition), definition).collect() == []
