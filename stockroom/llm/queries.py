"""The corpus operators applied to the tables of one folder, a row per document, page or host."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import subwords, toxicity
from stockroom.llm.bpe import decode_documents, encode_documents
from stockroom.llm.decontaminate import find_contamination, is_contaminated
from stockroom.llm.html_text import extract_main_text, train
from stockroom.llm.labelled import held_out, training_texts
from stockroom.llm.link_filter import judge_pages
from stockroom.llm.near_duplicates import near_duplicates
from stockroom.llm.nearest import top_inner_products
from stockroom.llm.page_layouts import labelled_pages
from stockroom.llm.quality_rules import apply_rules
from stockroom.llm.repeats import remove_repeated_passages
from stockroom.llm.token_alignment import align_documents, score_links
from stockroom.llm.vector_codes import compress_vectors
from stockroom.operators.joins import lookup_join
from stockroom.operators.keys import materialize

# Documents with at least this score are toxic.
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that an earlier document's passages cover, and a digest of the rest."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its class of near copies (shingles of five words, similarity 0.8 or more) and its number of links."""
    return near_duplicates(table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its word, symbol, line and repeat counts, and whether the quality rules keep it."""
    return apply_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of how many items."""
    found = find_contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is of good quality, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    model = subwords.train(*training_texts(docs, table(spark, folder, "labels"), "quality", per_class=1500))
    return subwords.score_documents(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_scores(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """``docs`` with their toxicity as ``score``, learned from the labelled documents of ``folder``."""
    model = toxicity.train(*training_texts(table(spark, folder, "documents"), table(spark, folder, "labels"), "toxic", per_class=1500))
    return toxicity.score_documents(docs, model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its worst passage is toxic, learned from the labelled ones."""
    scored = toxic_scores(spark, folder, table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON, by default of the lower-casing word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    definition = tokenizer_definition()
    encoded = encode_documents(table(spark, folder, "documents").select("doc_id", "text"), definition)
    return decode_documents(encoded, definition).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train(labelled_pages())).withColumn("n_chars", F.length("text").cast("long"))


# Which hosts and paths are known to be good or bad.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether to block its url, by rule or by the links between hosts."""
    return judge_pages(table(spark, folder, "pages"), URL_RULES)


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of a byte-level and of a sentence-piece tokenizer correspond.

    ``tokenizers`` is the folder of both definitions, by default ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_documents(table(spark, folder, "documents"), a.read(), b.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code of four bytes, the squared error of that, and the error summed over vectors of the same label."""
    coded, codebooks = compress_vectors(table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded)
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return lookup_join(coded, totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))
