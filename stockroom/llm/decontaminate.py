"""Benchmark passages in training documents, found by winnowing.

Of every run of ``span`` words, the smallest hash of its n-grams is kept as a
fingerprint. Two texts that share such a run keep the same hash at the same
place in it, so joining fingerprints finds every shared run; each hit is then
extended word by word along its alignment. Everything is built from Spark's own
functions.

A fingerprint is one number: 34 bits of hash above 30 bits of position. False
hits don't survive the comparison of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.expressions import covered, let, window_starts, words
from stockroom.operators.joins import lookup_join

# What separates words once A to Z are lower case: all of ASCII but digits and a to z.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PLACE_BITS = 30
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_words(text: Column) -> Column:
    """Words with only A to Z lower-cased."""
    ascii_only = F.octet_length(text) == F.length(text)
    return words(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _SEPARATORS)


def _hashes(w: Column, size: int) -> Column:
    """Hash and position of each run of ``size`` words, packed into one number."""
    mask = -(1 << _PLACE_BITS)
    return F.transform(window_starts(F.size(w), size), lambda i: F.xxhash64(F.slice(w, i, size)).bitwiseAND(F.lit(mask)).bitwiseOR(i.cast("long")))


def fingerprints(w: Column, span: int) -> Column:
    """For every run of ``span`` words, the smallest packed hash in it, each once."""
    size = (span + 1) // 2
    return let(_hashes(w, size), lambda h: F.array_distinct(F.transform(
        window_starts(F.size(w), span), lambda i: F.array_min(F.slice(h, i, span - size + 1)))))


def _unpacked(df: DataFrame, column: str, place: str) -> DataFrame:
    """One row per fingerprint with its hash and place."""
    packed = F.col("_packed")
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias("_packed")).select(
        *others, F.shiftright(packed, _PLACE_BITS).alias("hash"), packed.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias(place))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", span: int = 13) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_hit`` and ``item_ids``.

    A benchmark window is ``span`` consecutive words of an item, or a shorter
    item as a whole. ``n_hit`` counts the document's words inside any
    occurrence of a window, ``item_ids`` lists the items with such windows as
    sorted strings. Words are runs of letters, digits and non-ASCII characters,
    with A to Z lower-cased. NULL texts have no words; an item without an id
    still hits words but isn't listed. Columns of ``docs`` named as the results
    are replaced.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), lower_words(F.coalesce(F.col(item_text_col), F.lit(""))).alias("item")).where(
        "size(item) > 0").groupBy("item").agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    items = items.select("item", "ids", F.xxhash64("item").alias("key"))
    # At most span - 1 numbers: shorter items need the hashes of all runs of their length.
    short = sorted(r[0] for r in items.where(F.size("item") < span).select(F.size("item")).distinct().collect())

    # The key keeps rows apart that repeat an id with another text; equal rows share their hits.
    keyed = F.xxhash64(F.col(id_col), F.col(text_col))
    marks = lambda w: F.flatten(F.array(fingerprints(w, span), *(_hashes(w, n) for n in short))) if short else fingerprints(w, span)
    probes = _unpacked(docs.select(keyed.alias("row"), let(lower_words(F.coalesce(F.col(text_col), F.lit(""))), marks).alias("marks")), "marks", "place")
    own = F.when(F.size("item") >= span, fingerprints(F.col("item"), span))
    for n in short:
        own = own.when(F.size("item") == n, _hashes(F.col("item"), n))
    index = _unpacked(items.select("key", own.alias("marks")), "marks", "item_place")
    hits = lookup_join(probes, index, "hash").select("row", "key", (F.col("place") - F.col("item_place")).cast("int").alias("shift")).distinct()
    hits = lookup_join(hits, items, "key").groupBy("row").agg(F.collect_list(F.struct("shift", "item", "ids")).alias("_hits"))

    def extend(w: Column) -> Column:
        """Begin and length of each item window that the document holds, with the item's ids."""
        def along(hit: Column) -> Column:
            size = F.least(F.size(hit["item"]), F.lit(span))
            starts = F.filter(F.sequence(F.lit(1), F.size(hit["item"]) - size + 1), lambda i: (
                (i + hit["shift"] >= 1) & (F.slice(w, F.greatest(i + hit["shift"], F.lit(1)), size) == F.slice(hit["item"], i, size))))
            return F.struct(F.transform(starts, lambda i: F.struct((i + hit["shift"]).alias("at"), size.alias("size"))).alias("windows"), hit["ids"].alias("ids"))
        return F.filter(F.transform(F.col("_hits"), along), lambda x: F.size(x["windows"]) > 0)

    found = let(lower_words(F.col(text_col)), extend)
    rows = docs.drop("n_words", "n_hit", "item_ids").withColumn("_row", keyed)
    joined = rows.join(hits.withColumnRenamed("row", "_row"), "_row", "left").withColumn("_found", F.when(F.col("_hits").isNotNull(), found))
    # Windows in order of their begin; of those that begin together the longest counts.
    spans = F.array_sort(F.flatten(F.transform("_found", lambda x: x["windows"])))
    union = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(1).alias("end")),
        lambda a, x: F.struct((a["n"] + F.greatest(F.lit(0), x["at"] + x["size"] - F.greatest(a["end"], x["at"]))).alias("n"), F.greatest(a["end"], x["at"] + x["size"]).alias("end")),
        lambda a: a["n"])
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("_found", lambda x: x["ids"]))))
    return joined.select(
        *rows.drop("_row").columns,
        F.coalesce(F.size(words(F.col(text_col), _ANY_CASE)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(union, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in benchmark windows."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
