"""A text classifier on learned vectors of words, word pairs and character n-grams.

Every feature hashes to a row of an embedding table. A document is the average
of its features' vectors, a linear layer and softmax give its class. Both are
trained together by stochastic gradient descent.

Averaging and the linear layer commute, so for scoring each feature's vector
folds into one number: what it adds to the log-odds of class 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

from stockroom.llm import words as W

BITS = 17
_GRAM = 4  # bytes
_SAME = np.uint64(12345)


class SubwordModel(NamedTuple):
    """``log_odds`` by feature and the ``bias``; a text's log-odds are its features' mean plus the bias."""

    log_odds: np.ndarray
    bias: float


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (W.mix(hashes + np.uint64(kind)) >> np.uint64(64 - BITS)).astype(np.int32)


def features(texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: the rows of all texts' features, and where each text's begin."""
    words = W.split_words(texts)
    hashes = W.word_hashes(words)
    number, pairs = W.window_hashes(hashes, words, 2)
    # A word said twice in a row is the same feature whatever the word.
    pairs[hashes[number] == hashes[number + 1]] = _SAME
    data = words.data
    grams = np.zeros(max(len(data) - _GRAM + 1, 0), dtype=np.uint32)
    for k in range(_GRAM):
        grams = (grams << np.uint32(8)) | data[k:k + len(grams)]
    grams = ((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)
    # N-grams that reach into the next text are left out by ending each text's run early.
    first = np.minimum(words.offsets, len(grams))
    inside = np.ones(len(grams), dtype=bool)
    for k in range(1, _GRAM):
        at = words.offsets[1:-1] - k
        inside[at[(at >= 0) & (at < len(grams))]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return [(_bucket(hashes, 1), words.first), (_bucket(pairs, 2), np.searchsorted(number, words.first)), (grams[inside], kept[first])]


def train(texts: list[str], labels: list[int], dim: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> SubwordModel:
    """Fit the model; without texts of both classes it only knows the share of class 1."""
    share = (sum(labels) + 1) / (len(labels) + 2)
    if len(set(labels)) < 2:
        return SubwordModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    samples = []
    for text in texts:
        rows, counts = np.unique(np.concatenate([f for f, _ in features(pa.array([text]))]), return_counts=True)
        samples.append((rows, (counts / max(counts.sum(), 1)).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (1 << BITS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = np.full(1 << BITS, 1e-8, np.float32)  # squared gradients so far, which scale the steps
    target = np.eye(2, dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(samples)):
            rows, weight = samples[i]
            if not len(rows):
                continue
            own = vectors[rows]
            mean = weight @ own
            out = mean @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum() - target[i]
            back = layer @ error
            seen[rows] += (weight * weight) * (back @ back)
            layer -= 0.1 * step * np.outer(mean, error)
            bias -= 0.1 * step * error
            vectors[rows] = own - (step * weight / np.sqrt(seen[rows]))[:, None] * back
    return SubwordModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score(model: SubwordModel, texts) -> np.ndarray:
    """The probability of class 1 for each text."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, first in features(texts):
        sums = np.concatenate([[0], np.cumsum(model.log_odds[rows], dtype=np.float64)])
        total += sums[first[1:]] - sums[first[:-1]]
        count += np.diff(first)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))


def score_documents(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; a NULL or empty text gets the score of the bias alone."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for table in W.slices(batch, text_col, 1 << 20):
                yield pa.RecordBatch.from_arrays([table.column(id_col), pa.array(score(model, table.column(text_col)))], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
