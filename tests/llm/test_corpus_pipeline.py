"""Each stage of the corpus pipeline on a few documents, made up for the test, with columns that operators use too."""

from __future__ import annotations

import pytest

import corpus_pipeline as C

PROSE = "the old town lies by a slow river and many people walk over its stone bridge on clear winter days while boats pass"
SCHEMA = "doc_id long, text string, n_chars int, score double, n_words long, n_hit string, item_ids string, secrets string, hits int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, a third of them toxic, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, f"{PROSE} number {i}" + (" you vile stupid idiot scum" if i % 3 == 0 else ""), i % 3 == 0) for i in range(400)]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[2])) for r in rows], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", "which of these nine answers names the largest moon of the sixth planet here")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, folder, stage, texts):
    docs = spark.createDataFrame([(i, t, len(t or ""), 0.25, 7, "a", "b", "c", 1) for i, t in enumerate(texts)], SCHEMA)
    out = dict(C.STAGES)[stage](spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    found = {r.doc_id: r for r in out.collect()}
    assert all(tuple(r)[3:] == (0.25, 7, "a", "b", "c", 1) for r in found.values())
    return found


def test_toxic_documents_go(spark, folder):
    assert set(run(spark, folder, "toxicity", [PROSE, f"{PROSE} you vile stupid idiot scum", None, ""])) == {0, 2, 3}


def test_near_copies_go(spark, folder):
    assert set(run(spark, folder, "near duplicates", [PROSE, PROSE + " by", "something else", PROSE, None])) == {0, 2, 4}


def test_benchmark_passages_go(spark, folder):
    item = "Which of these nine answers names the largest moon of the sixth planet here"
    assert set(run(spark, folder, "benchmark decontamination", [PROSE, f"{PROSE} {item}", f"{PROSE} {item} " + PROSE * 20, None])) == {0, 2, 3}


def test_secrets_are_masked(spark, folder):
    texts = ["use password=hunter2Blue99 now", "ISBN 978-3-16-148410-0 and order 202400018377215", None]
    found = run(spark, folder, "secrets", texts)
    assert [found[i].text for i in range(3)] == ["use password=[SECRET] now", texts[1], None]
    assert [found[i].n_chars for i in range(3)] == [25, len(texts[1]), 0]
