"""Removal of repeated passages against a direct version over all windows."""

from __future__ import annotations

import random

import pytest

from stockroom.llm.repeats import remove_repeated_passages

SPAN = 13


def expected(rows, span=SPAN):
    earliest: dict[tuple, int] = {}
    late = 1 << 63
    texts = [(late if i is None else i, (t or "").split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - span + 1):
            key = tuple(words[k:k + span])
            earliest[key] = min(earliest.get(key, i), i)
    out = []
    for (i, words), (given, _) in zip(texts, rows):
        gone = set()
        for k in range(len(words) - span + 1):
            if earliest[tuple(words[k:k + span])] < i:
                gone.update(range(k, k + span))
        out.append((given, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def key(row):
    return (row[0] is None, row[0] or 0, row[1:])


def run(spark, rows, **kwargs):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, remove_repeated_passages(docs, **kwargs).collect()), key=key)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [prose(n) for n in (12, 13, 14, 20, 60)]
    out = []
    for i in range(120):
        words = prose(rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            at, passage = rng.randrange(len(words) + 1), rng.choice(passages)
            words[at:at] = passage
        out.append((i * 7 % 120, "  ".join(words) + rng.choice(["", "\n", " \t"])))
    base = prose(80)
    for i in range(120, 150):  # near copies: two words differ
        copy = list(base)
        copy[rng.randrange(80)] = copy[rng.randrange(80)] = f"x{i}"
        out.append((i, " ".join(copy)))
    return out


def test_matches_direct_version(spark, rows):
    assert run(spark, rows) == sorted(expected(rows), key=key)


def test_other_span(spark, rows):
    assert run(spark, rows, span=6) == sorted(expected(rows, 6), key=key)


def test_odd_rows(spark):
    text = " ".join(f"a{i}" for i in range(20))
    rows = [(None, text), (None, None), (1, text), (1, text), (1, "other " + text), (2, ""), (3, None), (4, "é " * 3000 + text), (-5, "x y"), (5, "ha " * 500)]
    assert run(spark, rows) == sorted(expected(rows), key=key)


def test_empty_table_and_extra_columns(spark):
    assert run(spark, []) == []
    docs = spark.createDataFrame([(1, "a b", 3, "x")], "doc_id long, text string, part int, id string")
    assert remove_repeated_passages(docs).collect() == [(1, 2, 0, "a b")]
