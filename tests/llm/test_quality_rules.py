"""Quality measures against a plain version, and the rules on texts that break one each."""

from __future__ import annotations

import random
import re

from stockroom.llm.quality_rules import apply_rules

WHITE = " \t\n\x0b\x0c\r"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def run(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in apply_rules(docs).collect()}


def test_measures_match_a_plain_version(spark):
    rng = random.Random(1)
    words = ["the", "a", "Größe", "b|c", "#x", "z", "𝒳y", " n"]
    texts = [None, "", " \n\t ", "one", "ha " * 700, "\n\na b\n a b\na b\n"]
    for _ in range(150):
        part = [rng.choice(words) for _ in range(rng.randrange(1, 25))]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\r\n", "\x0b"]) for w in part * rng.choice([1, 1, 2, 3]) + part[:rng.randrange(len(part))]))
    found = run(spark, texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text


def test_each_rule(spark):
    rng = random.Random(2)
    prose = " ".join(rng.choice(["the", "cat", "of", "seven", "hills", "went", "to", "town", "and", "slept"]) for _ in range(80))
    bad = {
        "symbols": prose.replace(" ", " # "), "exclamation marks": prose.replace(" ", "!! "),
        "stop words": " ".join(f"word{i}" for i in range(60)), "word length": " ".join(["the"] + [f"{i}" * 30 for i in range(60)]),
        "repeated lines": "\n".join([prose] + ["a line of it"] * 5),
    }
    found = run(spark, [prose, *bad.values()])
    assert found[0].kept and found[0].broken_rules == []
    for i, name in enumerate(bad, 1):
        assert name in found[i].broken_rules and not found[i].kept


def test_empty_table_and_clashing_columns(spark):
    assert run(spark, []) == {}
    docs = spark.createDataFrame([(1, "a b", 3, 4)], "doc_id long, text string, m int, n_words int")
    assert apply_rules(docs).first().n_words == 2
