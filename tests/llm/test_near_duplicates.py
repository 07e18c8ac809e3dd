"""Near-duplicate classes against a direct comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from stockroom.llm import near_duplicates as N
from stockroom.llm.components import components


def grams(text, n):
    words = (text or "").split()
    return {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()


def expected(rows, n=5, threshold=0.8):
    sets = [grams(t, n) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, near in enumerate(links):
            least = min([label[i], *(label[j] for j in near)])
            for j in [i, *near]:
                if label[j] != least:
                    label[j], changed = least, True
    head: dict[int, int] = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            head[label[i]] = min(head.get(label[i], d), d)
    return sorted(((d, head.get(label[i]), len(links[i])) for i, (d, _) in enumerate(rows)), key=str)


def run(spark, rows, **kwargs):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, N.near_duplicates(docs, **kwargs).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    out = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 90, 200]))]
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    rng.shuffle(out)
    return list(enumerate(out, 10))


def test_matches_all_pairs(spark, rows, monkeypatch):
    assert run(spark, rows) == expected(rows)
    monkeypatch.setattr(N, "BLOCK", 4)  # clusters now span many pairs of blocks
    assert run(spark, rows) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"a{i % 5000}" for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a b c"), (4, "a b c"), (5, "a  b\tc"), (5, "a b c d"), (6, long), (7, long + " end"), (6, long)]
    assert run(spark, rows) == expected(rows)
    assert run(spark, []) == []
    docs = spark.createDataFrame([(1, "x y", 3, 4)], "doc_id long, text string, node int, id int")
    assert N.near_duplicates(docs).collect() == [(1, 1, 0)]


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = N.choose_bands(threshold, 0.999)
        assert 1 - (1 - threshold**rows) ** bands >= 0.999 and bands * rows <= 256


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 450), (7, 7)]
    found = dict(components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(201)} | {400: 400, 450: 400, 500: 400}


def test_one_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text + " x"), (7, text + " y"), (7, text), (7, text), (8, text + " z"), (9, "apart from all"), (None, "no id at all"), (None, "no id at all"), (3, None), (4, "")]
    kept = N.keep_one_of_each(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string"))
    found = kept.collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 3, 4, 7, 9] and kept.columns == ["doc_id", "text", "component"]
    assert [r.text for r in found if r.doc_id is None] == ["no id at all"]
