"""Benchmark passages found by winnowing against a search for every window."""

from __future__ import annotations

import random
import re

from stockroom.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(docs, items, span=13):
    out = []
    for i, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(span, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == item[k:k + size]:
                        hit.update(range(at, at + size))
                        ids.add(item_id)
        out.append((i, len(own), len(hit), sorted(x for x in ids if x is not None)))
    return sorted(out, key=str)


def run(spark, docs, items):
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=str)


def make(rng, short):
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "The"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(f"i{k}", " ".join(prose(rng.randrange(13, 50)))) for k in range(12)]
    items += [("copy", items[0][1]), (None, items[1][1]), ("none", None), ("empty", "?!"), ("junk", "ha " * 30)]
    if short:
        items += [("s1", "Rare"), ("s3", "w1 w2 w3"), ("s7", " ".join(prose(7)))]
    docs = [(1, None), (2, ""), (None, "ha! " * 40), (3, "rare words"), (3, "w1, W2 w3"), (3, "w1, W2 w3")]
    for i in range(60):
        text = prose(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            source = words(rng.choice(items)[1])
            at, n = rng.randrange(len(source) or 1), rng.choice([12, 13, 20, 60])
            text[rng.randrange(len(text) + 1):0] = source[at:at + n]
        docs.append((10 + i, rng.choice([" ", ", ", "\n"]).join(text).upper() if i % 4 == 0 else " ".join(text)))
    return docs, items


def test_matches_direct_search(spark):
    for seed, short in ((1, False), (2, True)):
        docs, items = make(random.Random(seed), short)
        assert run(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    assert run(spark, [], [("a", "b c")]) == []
    assert run(spark, [(1, "b c")], []) == [(1, 2, 0, [])]


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "x")], "doc_id long, text string, hits int, ids string")
    found = find_contamination(docs, spark.createDataFrame([("i", "b c")], "item_id string, text string")).collect()
    assert [(r.hits, r.ids, r.n_hit, r.item_ids) for r in found] == [(5, "x", 2, ["i"])]
