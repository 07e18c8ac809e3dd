"""Text classifiers on small texts made up for the test: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm import subwords, toxicity
from stockroom.llm.labelled import held_out, training_texts

WORDS = "river stone house letter winter bridge market paper small north road people before after walked slowly".split()


def corpus(seed, n=500, size=120):
    """Texts of common words; those labelled 1 hold one form of a made-up stem somewhere."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(5, size))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "grumvo" + rng.choice(["l", "k", "ts", "ren", "pi"]) + rng.choice("aeiou")
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_network_gradients():
    rng = np.random.default_rng(0)
    model = {k: v.astype(np.float64) for k, v in toxicity.new_model().items()}
    inputs, windows = toxicity.read(pa.array(["some words here", "a b " * 30]))
    weight = rng.normal(size=len(windows.steps))
    loss = lambda m: weight @ toxicity.forward(m, toxicity.gate_inputs(m, toxicity._vectors(m, inputs)).astype(np.float64), windows.steps)[0]
    vectors = toxicity._vectors(model, inputs)
    _, saved = toxicity.forward(model, toxicity.gate_inputs(model, vectors), windows.steps, keep=True)
    grad = toxicity.backward(model, inputs, vectors, windows.steps, saved, weight)
    for name, value in model.items():
        at = np.unravel_index(np.argmax(np.abs(grad[name])), value.shape)
        moved = []
        for step in (1e-2, -1e-2):
            other = value.copy()
            other[at] += step
            moved.append(loss(model | {name: other}))
        assert (moved[0] - moved[1]) / 2e-2 == pytest.approx(grad[name][at], rel=0.02, abs=1e-4), name


def test_network_finds_one_word_in_a_text():
    model = toxicity.train(*corpus(1))
    texts, labels = corpus(2)
    found = toxicity.score(model, pa.array(texts)) >= 0.7
    assert (found == np.array(labels)).mean() > 0.97


def test_windows_cover_every_word():
    inputs, windows = toxicity.read(pa.array([" ".join(f"w{i}" for i in range(n)) for n in (0, 1, 32, 33, 100)]))
    assert [len(set(windows.steps[windows.text == t].ravel()) - {-1}) for t in range(5)] == [0, 1, 32, 33, 100]


def test_subword_model():
    rng = random.Random(3)
    make = lambda label: " ".join(rng.choice(WORDS) + ("##" if label and rng.random() < 0.4 else "") for _ in range(60))
    labels = [i % 2 for i in range(300)]
    model = subwords.train([make(k) for k in labels], labels)
    assert ((subwords.score(model, pa.array([make(k) for k in labels])) >= 0.5) == np.array(labels)).mean() > 0.97


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 1), (1, "x", 2), (2, "long " * 50000, 3), (2, "long " * 50000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for module, model in ((toxicity, toxicity.train([], [])), (subwords, subwords.train([], []))):
        found = module.score_documents(docs, model).collect()
        assert len(found) == 5 and all(r["score"] == pytest.approx(0.5) for r in found)
        assert module.score_documents(docs.limit(0), model).collect() == []


def test_training_texts(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(50, None), (None, 1)], "doc_id long, toxic int")
    texts, found = training_texts(docs, labels, "toxic", per_class=10)
    out = {f"t{r[0]}" for r in docs.where(held_out("doc_id")).collect()}
    assert 0 < len(out) < 60 and not out & set(texts)
    assert found.count(0) == found.count(1) == 10 and all(int(t[1:]) % 2 == k for t, k in zip(texts, found))
