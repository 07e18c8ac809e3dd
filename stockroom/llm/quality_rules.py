"""Document quality rules as one projection of Spark functions.

``RULES`` is a table of ratios with the range that a well-formed text keeps to.
:func:`apply_rules` compiles it, with the measures that the ratios use, into
columns of a single projection: no user function runs and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.expressions import covered, let, window_starts, words

WHITE = r"[\x20\x09-\x0D]+"
_REPEAT = 8  # words of a window that counts as repeated

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for was on are with as at be this have from or by an not "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de et un une du en est que pour qui dans sur pas par au plus "
    "el los las y se del una por con no su para es al lo como más"
).split()

# Name, numerator, denominator, least and greatest allowed ratio (None: no limit).
RULES: Sequence[tuple[str, str, str, float | None, float | None]] = (
    ("word length", "word_chars", "n_words", 2.0, 14.0),
    ("symbols", "n_symbols", "n_words", None, 0.2),
    ("exclamation marks", "n_exclamations", "n_words", None, 0.3),
    ("stop words", "n_stop_words", "n_words", 0.02, None),
    ("repeated lines", "n_dup_lines", "n_lines", None, 0.6),
)


def repeat_words(of: Column, size: int = _REPEAT) -> Column:
    """Words inside windows of ``size`` words that occur twice or more in the array ``of``."""
    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), (i + 1).alias("at"))))
        twice = let(ranked, lambda r: F.filter(r, lambda e, i: (
            (e["h"] == F.get(r, i - 1)["h"]) | (e["h"] == F.get(r, i + 1)["h"]))))
        return covered(F.array_sort(F.transform(twice, lambda e: e["at"])), size)

    hashes = F.transform(window_starts(F.size(of), size), lambda i: F.xxhash64(F.slice(of, i, size)))
    # Most texts repeat nothing, which a set of hashes tells without sorting.
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), F.coalesce(count(h), F.lit(0))).otherwise(0))


def measures(text: Column) -> Column:
    """The counts that the rules use, as one struct."""
    def of(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(lines, lambda l: F.struct(*(value.cast("long").alias(name) for name, value in {
            "n_words": F.size(w),
            "word_chars": F.length(F.regexp_replace(text, WHITE, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_exclamations": F.length(F.regexp_replace(text, r"[^!]+", "")),
            "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))),
            "n_lines": F.size(l),
            "n_dup_lines": F.size(l) - F.size(F.array_distinct(l)),
            "n_repeat_words": repeat_words(w),
        }.items())))

    return let(words(text, WHITE), of)


def broken_rules(m: Column, rules: Sequence[tuple] = RULES) -> Column:
    """Names of the rules whose ratio is out of range; a ratio to zero breaks none."""
    def broken(part: str, whole: str, least: float | None, most: float | None) -> Column:
        out = F.lit(False)
        if least is not None:
            out = out | (m[part] < least * m[whole])
        if most is not None:
            out = out | (m[part] > most * m[whole])
        return out & (m[whole] > 0)

    return F.filter(F.array(*(F.when(broken(*rule), F.lit(name)) for name, *rule in rules)), lambda name: name.isNotNull())


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[tuple] = RULES,
                least_words: int = 20, most_repeated: float = 0.3) -> DataFrame:
    """One row per document: its measures, the rules it breaks and whether to keep it.

    ``base_failed`` marks texts of fewer than ``least_words`` words and those
    with more than ``most_repeated`` of their words in repeated passages. The
    others are kept if they break no rule. Words are separated by ASCII white
    space; a NULL text has none. Rows are judged alone, so repeated ids don't
    matter. Other columns of ``docs`` are ignored.
    """
    m = F.col("m")
    measured = docs.select(F.col(id_col), measures(F.coalesce(F.col(text_col), F.lit(""))).alias("m"))
    failed = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > round(100 * most_repeated) * m["n_words"])
    broken = broken_rules(m, rules)
    return measured.select(id_col, "m.*", broken.alias("broken_rules"), failed.alias("base_failed"),
                           (~failed & (F.size(broken) == 0)).alias("kept"))
