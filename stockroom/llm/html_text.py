"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: the text between two block-level tags. The
field labels each block as main text or not from its ancestor tags with their
classes, its length, links and punctuation, and from its neighbours' labels. It
is trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

from stockroom.llm import words as W

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|svg|textarea|title|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[a-z]+")
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr "
              "q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A leaf block's text and its features."""

    text: str
    features: list[str]


class Field(NamedTuple):
    """Weights by feature (other and main text) and of the steps from one label to the next."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray


def _features(text: str, path: Sequence[tuple[str, tuple[str, ...]]], links: int) -> list[str]:
    out = list(dict.fromkeys([f"in {tag}" for tag, _ in path] + [f"name {name}" for _, names in path for name in names]))
    size = len(text)
    out.append(f"tag {path[-1][0] if path else ''}")
    out.append(f"size {min(size.bit_length(), 10)}")
    out.append(f"links {min(5, 5 * links // size)}")
    out.append(f"stops {min(4, text.count('.') + text.count(','))}")
    if text[0] in "©®" or "©" in text[:20]:
        out.append("rights")
    return out


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with character references decoded and white space collapsed."""
    out: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, _features(text, path, linked)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if token[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if token[2]:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == tag:
                    del path[k:]
                    break
            continue
        if path and path[-1][0] in _CLOSED_BY.get(tag, ()) or path and path[-1][0] == "p":
            path.pop()
        if tag not in _VOID:
            names = tuple(_PART.findall(" ".join("".join(m) for m in _NAMES.findall(token[4])).lower())) if "=" in token[4] else ()
            path.append((tag, names))
    add(page[at:])
    close()
    return out


def _scores(field: Field, page: Sequence[Block]) -> np.ndarray:
    none = (0.0, 0.0)
    return np.array([[sum(w) for w in zip(*(field.weights.get(f, none) for f in block.features))] for block in page])


def viterbi(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The likeliest labels of a sequence."""
    off, on = scores[0]
    (stay_off, start), (stop, stay_on) = steps.tolist()
    back = []
    for a, b in scores[1:].tolist():
        back.append((0 if off + stay_off >= on + stop else 1, 0 if off + start > on + stay_on else 1))
        off, on = max(off + stay_off, on + stop) + a, max(off + start, on + stay_on) + b
    out = [int(on > off)]
    for choice in reversed(back):
        out.append(choice[out[-1]])
    return out[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label and the expected number of each step, by the forward-backward recursion."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for i in range(1, n):
        ahead[i] = scores[i] + np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
    for i in range(n - 2, -1, -1):
        later = scores[i + 1] + behind[i + 1]
        behind[i] = np.logaddexp(steps[:, 0] + later[0], steps[:, 1] + later[1])
    total = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + steps + (scores + behind)[1:, None, :] - total).sum(axis=0) if n > 1 else np.zeros((2, 2))
    return np.exp(ahead + behind - total), pairs


def train(pages: Sequence[tuple[str, str]], epochs: int = 15, rate: float = 0.2, decay: float = 1e-4, seed: int = 1) -> Field:
    """Fit the field to pages given as HTML and their main text, whose blocks are parted by blank lines."""
    rng = np.random.default_rng(seed)
    samples = []
    for page, main in pages:
        own, wanted = blocks(page), set(main.split("\n\n"))
        if own:
            samples.append((own, np.array([int(b.text in wanted) for b in own])))
    index = {f: i for i, f in enumerate(sorted({f for own, _ in samples for b in own for f in b.features}))}
    weights, steps = np.zeros((len(index), 2)), np.zeros((2, 2))
    coded = [([np.array([index[f] for f in b.features]) for b in own], labels) for own, labels in samples]
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for k in rng.permutation(len(coded)):
            rows, labels = coded[k]
            chance, pairs = _expected(np.array([weights[r].sum(axis=0) for r in rows]), steps)
            lean = np.eye(2)[labels] - chance
            for r, g in zip(rows, lean):
                np.add.at(weights, r, step * g)
            np.add.at(steps, (labels[:-1], labels[1:]), step)
            steps -= step * pairs
            steps *= 1 - step * decay
        weights *= 1 - step * decay * len(coded)
    return Field({f: tuple(weights[i].tolist()) for f, i in index.items()}, steps)


def main_text(field: Field, page: str | None) -> str:
    """The blocks labelled as main text, parted by blank lines."""
    own = blocks(page or "")
    if not own:
        return ""
    return "\n\n".join(b.text for b, label in zip(own, viterbi(_scores(field, own), field.steps)) if label)


def extract_main_text(pages: DataFrame, field: Field, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns of ``pages`` but the HTML, and its main text (empty for a NULL page). A column of that name is replaced."""
    rest = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = W.extended(pages.select(rest), **{text_col: "string"})

    def run(batches):
        for batch in batches:
            for table in W.slices(batch, html_col):
                texts = pa.array([main_text(field, page) for page in table.column(html_col).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(table.column(c) for c in rest), texts], names=schema.names)

    return pages.select(*rest, html_col).mapInArrow(run, schema)
