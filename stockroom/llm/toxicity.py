"""Toxicity of whole texts by a bidirectional gated recurrent network with attention pooling.

A word's input is a learned vector of the word (hashed) beside the mean of
learned vectors of its character n-grams, so a new form of a known stem is
understood. Texts are read in overlapping windows of words; in each window two
gated recurrent layers run in either direction, attention pools their states
and a logistic unit scores the window. A text is as toxic as its worst window.

Documents carry one label, not one a window. Training therefore starts from the
windows that hold the n-grams most typical of toxic texts. Later passes take,
of the other texts, the windows that the network wrongly finds most toxic.

Equal words have equal inputs, so a task computes the gates' input part once for
each distinct word and looks it up for every step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

from stockroom.llm import words as W

WINDOW, STRIDE = 32, 16  # words
HIDDEN, WORD_DIM, CHAR_DIM = 8, 8, 8
WORD_BITS, CHAR_BITS = 14, 14


class Inputs(NamedTuple):
    """Distinct words of some texts: the row of each in the word table, and the rows of its character n-grams."""

    word: np.ndarray
    grams: np.ndarray
    first: np.ndarray


class Windows(NamedTuple):
    """Numbers of distinct words by window and step (-1: past the end), and the text of each window."""

    steps: np.ndarray
    text: np.ndarray


def read(texts) -> tuple[Inputs, Windows]:
    """The distinct words and all overlapping windows of a text column."""
    words = W.split_words(texts)
    _, sample, number = np.unique(W.word_hashes(words), return_index=True, return_inverse=True)
    start, end = words.start[sample], words.end[sample]
    length = end - start
    first = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - start, length)
    data = np.concatenate([words.data, np.full(3, W.SPACE, np.uint8)])
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    left = np.where(at == np.repeat(start, length), np.uint32(W.SPACE), data[at - 1])
    stop = np.repeat(end, length)
    after = [np.where(at + k < stop, data[at + k], np.uint32(W.SPACE)) for k in (1, 2)]
    gram = (((left << np.uint32(8) | data[at]) << np.uint32(8) | after[0]) << np.uint32(8)) | after[1]
    gram = ((gram * np.uint32(2654435761)) >> np.uint32(32 - CHAR_BITS)).astype(np.int64)
    # The word's hash ignores case and what follows its last letter.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(gram.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
    word = (W.mix(total[first[1:]] - total[first[:-1]]) >> np.uint64(64 - WORD_BITS)).astype(np.int64)

    count = np.maximum(1, -(-(words.counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(count)), count)
    begin = words.first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    place = begin[:, None] + np.arange(WINDOW)
    number = np.concatenate([number, [-1]])
    steps = np.where(place < words.first[text + 1][:, None], number[np.minimum(place, len(number) - 1)], -1)
    return Inputs(word, gram, first), Windows(steps, text)


def new_model(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return {
        "word": normal(0.05, 1 << WORD_BITS, WORD_DIM), "char": normal(0.3, 1 << CHAR_BITS, CHAR_DIM),
        "gates": normal(0.3, 2, WORD_DIM + CHAR_DIM, 3 * HIDDEN), "state": normal(0.3, 2, HIDDEN, 3 * HIDDEN),
        "gate_bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "attention": normal(0.1, 2 * HIDDEN),
        "out": normal(0.3, 2 * HIDDEN), "bias": np.zeros(1, np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _vectors(model: dict, inputs: Inputs) -> np.ndarray:
    """The input vector of each distinct word."""
    out = np.empty((len(inputs.word), WORD_DIM + CHAR_DIM), np.float32)
    out[:, :WORD_DIM] = model["word"][inputs.word]
    if len(inputs.word):
        out[:, WORD_DIM:] = np.add.reduceat(model["char"][inputs.grams], inputs.first[:-1]) / np.diff(inputs.first)[:, None]
    return out


def gate_inputs(model: dict, vectors: np.ndarray) -> np.ndarray:
    """What each word adds to the gates of either direction; the last row is for steps past the end."""
    out = np.zeros((2, len(vectors) + 1, 3 * HIDDEN), np.float32)
    np.add(vectors @ model["gates"], model["gate_bias"], out=out[:, :-1])
    return out


def forward(model: dict, part: np.ndarray, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Log-odds of each window from its words' :func:`gate_inputs`; with ``keep``, also what the backward pass needs."""
    n, h = len(steps), HIDDEN
    states = np.zeros((2, WINDOW + 1, n, h), np.float32)
    saved = {"zr": np.zeros((2, WINDOW, n, 2 * h), np.float32), "new": np.zeros((2, WINDOW, n, h), np.float32),
             "old": np.zeros((2, WINDOW, n, h), np.float32)} if keep else {}
    inside = steps >= 0
    for way in (0, 1):
        state = states[way, 0]
        for k in range(WINDOW):
            t = k if way == 0 else WINDOW - 1 - k
            x, u = part[way][steps[:, t]], state @ model["state"][way]
            zr = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
            new = np.tanh(x[:, 2 * h:] + zr[:, h:] * u[:, 2 * h:])
            step = new + zr[:, :h] * (state - new)
            state = states[way, k + 1] = np.where(inside[:, t, None], step, state)
            if keep:
                saved["zr"][way, k], saved["new"][way, k], saved["old"][way, k] = zr, new, u[:, 2 * h:]
    seen = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=2)  # step, window, unit
    weight = np.where(inside.T, seen @ model["attention"], np.float32(-1e9))
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, seen)
    return pooled @ model["out"] + model["bias"][0], saved | {"states": states, "seen": seen, "weight": weight, "pooled": pooled}


def backward(model: dict, inputs: Inputs, vectors: np.ndarray, steps: np.ndarray, saved: dict, error: np.ndarray) -> dict:
    """Gradients of the loss by parameter, from the loss's gradient by each window's log-odds."""
    h, inside = HIDDEN, steps >= 0
    grad = {k: np.zeros_like(v) for k, v in model.items() if k not in ("word", "char")}
    weight, seen, pooled = saved["weight"], saved["seen"], saved["pooled"]
    grad["out"], grad["bias"][0] = error @ pooled, error.sum()
    to_pooled = error[:, None] * model["out"]
    lean = weight * (np.einsum("nh,tnh->tn", to_pooled, seen) - (to_pooled * pooled).sum(axis=1))
    grad["attention"] = np.einsum("tn,tnh->h", lean, seen)
    to_seen = weight[:, :, None] * to_pooled + lean[:, :, None] * model["attention"]
    to_vectors = np.zeros_like(vectors)
    for way in (0, 1):
        back = np.zeros((len(steps), h), np.float32)
        to_part = np.zeros((len(vectors) + 1, 3 * h), np.float32)
        for k in range(WINDOW - 1, -1, -1):
            t = k if way == 0 else WINDOW - 1 - k
            on = inside[:, t, None]
            back = back + to_seen[t][:, way * h:(way + 1) * h]
            z, r = saved["zr"][way, k][:, :h], saved["zr"][way, k][:, h:]
            new, old, state = saved["new"][way, k], saved["old"][way, k], saved["states"][way, k]
            live = np.where(on, back, 0)
            to_new = live * (1 - z) * (1 - new * new)
            to_gates = np.concatenate([live * (state - new) * z * (1 - z), to_new * old * r * (1 - r), to_new], axis=1)
            to_state = to_gates.copy()
            to_state[:, 2 * h:] *= r
            grad["state"][way] += state.T @ to_state
            np.add.at(to_part, steps[:, t], to_gates)
            back = np.where(on, live * z + to_state @ model["state"][way].T, back)
        grad["gates"][way] = vectors.T @ to_part[:-1]
        grad["gate_bias"][way] = to_part[:-1].sum(axis=0)
        to_vectors += to_part[:-1] @ model["gates"][way].T
    length = np.diff(inputs.first)
    grad["word"] = np.zeros_like(model["word"])
    np.add.at(grad["word"], inputs.word, to_vectors[:, :WORD_DIM])
    grad["char"] = np.zeros_like(model["char"])
    np.add.at(grad["char"], inputs.grams, np.repeat(to_vectors[:, WORD_DIM:] / length[:, None], length, axis=0))
    return grad


def _odds(inputs: Inputs, table: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Per distinct word, the log-odds that a text with its most telling character n-gram is labelled."""
    share = (table + 0.5) / (texts[:, None] + 1)
    return np.maximum.reduceat(np.log(share[1] / share[0])[inputs.grams], inputs.first[:-1]) if len(inputs.word) else np.zeros(0)


def _count(slices, table: np.ndarray) -> None:
    """Add to ``table`` how many texts of each label hold each character n-gram."""
    for texts, labels in slices:
        inputs, windows = read(texts)
        for i, rows in enumerate(np.split(windows.steps, np.flatnonzero(np.diff(windows.text)) + 1)):
            words = np.unique(rows[rows >= 0])
            if len(words):
                table[labels[i], np.unique(np.concatenate([inputs.grams[inputs.first[w]:inputs.first[w + 1]] for w in words]))] += 1


def _subset(inputs: Inputs, words: np.ndarray) -> Inputs:
    length = np.diff(inputs.first)[words]
    first = np.concatenate([[0], np.cumsum(length)])
    return Inputs(inputs.word[words], inputs.grams[np.arange(first[-1]) + np.repeat(inputs.first[words] - first[:-1], length)], first)


def _renumbered(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of some windows, and the windows in terms of them."""
    distinct, number = np.unique(steps, return_inverse=True)
    past = int(len(distinct) > 0 and distinct[0] < 0)
    return distinct[past:], number.reshape(steps.shape) - past


def _choose(slices, table: np.ndarray, texts: np.ndarray, model: dict | None, rng) -> tuple[Inputs, np.ndarray, np.ndarray]:
    """Windows to train on and their labels: the most telling of every text, and two others of texts without the label.

    With a model, it says which window of a text without the label is the most misleading.
    """
    chosen, steps, target, size = [], [], [], 0
    for part, labels in slices:
        inputs, windows = read(part)
        scores = np.append(_odds(inputs, table, texts), -99.0)[windows.steps].max(axis=1)
        if model is not None:
            scores = np.where(labels[windows.text] == 1, scores, _score_windows(model, inputs, windows))
        order = np.lexsort((scores, windows.text))
        last = np.flatnonzero(np.diff(windows.text[order], append=-1))
        first = np.concatenate([[0], last[:-1] + 1])
        others = [order[rng.integers(first, last + 1)][labels == 0] for _ in range(2)]
        rows = np.concatenate([order[last], *others])
        distinct, number = _renumbered(windows.steps[rows])
        chosen.append(_subset(inputs, distinct))
        steps.append(np.where(number >= 0, number + size, -1))
        target.append(labels[windows.text[rows]])
        size += len(distinct)
    length = np.concatenate([np.diff(c.first) for c in chosen])
    merged = Inputs(np.concatenate([c.word for c in chosen]), np.concatenate([c.grams for c in chosen]), np.concatenate([[0], np.cumsum(length)]))
    return merged, np.concatenate(steps), np.concatenate(target)


def train(texts: list[str], labels: list[int], epochs: int = 12, batch: int = 128, rate: float = 0.01, hide: float = 0.6, seed: int = 1) -> dict:
    """Fit the network; without texts of both classes it scores every text by the share of class 1.

    ``hide`` is the share of words that a step knows by their characters only.
    """
    model, rng = new_model(seed), np.random.default_rng(seed)
    labels = np.array(labels, dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return model | {"out": np.zeros_like(model["out"]), "bias": np.array([np.log(share / (1 - share))], np.float32)}
    # Texts are read in small parts, so only the chosen windows stay in memory.
    slices = [(pa.array(texts[i:i + 100]), labels[i:i + 100]) for i in range(0, len(texts), 100)]
    table, count = np.zeros((2, 1 << CHAR_BITS)), np.bincount(labels, minlength=2)
    _count(slices, table)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items()}
    done = 0
    for epoch in range(epochs):
        if epoch in (0, epochs // 2):
            inputs, windows, target = _choose(slices, table, count, model if epoch else None, rng)
        for rows in np.array_split(rng.permutation(len(windows)), -(-len(windows) // batch)):
            distinct, steps = _renumbered(windows[rows])
            own = _subset(inputs, distinct)
            vectors = _vectors(model, own)
            vectors[:, :WORD_DIM] *= rng.random((len(vectors), 1)) >= hide
            odds, saved = forward(model, gate_inputs(model, vectors), steps, keep=True)
            grad = backward(model, own, vectors, steps, saved, ((_sigmoid(odds) - target[rows]) / len(rows)).astype(np.float32))
            done += 1
            for k, g in grad.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model[k] -= rate * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.999**done)) + 1e-6)
    return model


def _score_windows(model: dict, inputs: Inputs, windows: Windows, size: int = 4096) -> np.ndarray:
    part = gate_inputs(model, _vectors(model, inputs))
    return np.concatenate([forward(model, part, windows.steps[i:i + size])[0] for i in range(0, len(windows.steps), size)])


def score(model: dict, texts) -> np.ndarray:
    """The toxicity of each text: the probability of its highest window."""
    inputs, windows = read(texts)
    if not len(windows.text):
        return np.zeros(0)
    first = np.searchsorted(windows.text, np.arange(len(texts)))
    return _sigmoid(np.maximum.reduceat(_score_windows(model, inputs, windows), first).astype(np.float64))


def score_documents(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``; every window of the whole text counts.

    A NULL or empty text is one window without words. A column named ``score``
    is replaced.
    """
    docs = docs.drop("score")
    schema = W.extended(docs, score="double")

    def run(batches):
        for batch in batches:
            for table in W.slices(batch, text_col, 1 << 19):
                yield pa.RecordBatch.from_arrays([*table.columns, pa.array(score(model, table.column(text_col)))], names=schema.names)

    return docs.mapInArrow(run, schema)
