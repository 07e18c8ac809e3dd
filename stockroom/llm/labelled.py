"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows whose id hashes to this remainder are kept out of training.
FOLDS, HELD_OUT_FOLD = 3, 1


def held_out(id_col: str) -> Column:
    """Whether a row is kept out of training, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                   id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list[int]]:
    """Whole texts and labels of at most ``per_class`` rows of each class (0 and 1), chosen by a hash of the id."""
    usable = labels.where(~held_out(id_col) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = [usable.where(F.col("_label") == k).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for k in (0, 1)]
    # The choice holds two times per_class rows of two numbers, so it may be broadcast.
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col).select(
        id_col, text_col, "_label").collect()
    rows.sort(key=lambda row: (row[0], row[2], row[1] or ""))
    return [row[1] or "" for row in rows], [row[2] for row in rows]
