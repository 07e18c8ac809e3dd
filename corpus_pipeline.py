"""Cleans a document corpus and encodes it for language-model training.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns a DataFrame. ``run`` stores every stage's result
as Parquet before the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import encode_documents
from stockroom.llm.decontaminate import find_contamination, is_contaminated
from stockroom.llm.near_duplicates import keep_one_of_each
from stockroom.llm.queries import TOXIC, table, tokenizer_definition, toxic_scores
from stockroom.llm.secrets import find_secrets, redacted
from stockroom.operators.keys import checkpoint_dir


def _keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], **changed: Column) -> DataFrame:
    """``docs`` after a step that only needs ids and texts.

    The other columns pass through under names that no operator uses, so one
    called ``score`` or ``n_words`` comes out as it went in. ``changed`` gives
    columns that follow from the step's result instead.
    """
    names = {c: c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)}
    done = step(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return done.select(*(changed.get(c, F.col(name)).alias(c) for c, name in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a toxic passage, by the network that the folder's labelled documents train."""
    return _keeping_columns(docs, lambda d: toxic_scores(spark, folder, d).where(F.col("score") < TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return _keeping_columns(docs, lambda d: find_contamination(d, table(spark, folder, "benchmark")).where(~is_contaminated()))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential; ``n_chars`` follows a changed text."""
    def step(d: DataFrame) -> DataFrame:
        return find_secrets(d).withColumn("text", redacted(F.col("text"), F.col("secrets")))

    if "n_chars" not in docs.columns:
        return _keeping_columns(docs, step)
    size = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col(f"_own_{docs.columns.index('n_chars')}"))
    return _keeping_columns(docs, step, n_chars=size.cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results go to a new folder beside the session's checkpoints."""
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
