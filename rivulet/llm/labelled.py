"""Bounded samples of labelled documents, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its key as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, most: int, folds: int, fold: int
) -> DataFrame:
    """(text, label) of at most ``most`` documents of each label outside the held-out fold.

    They are the first by a hash of their id, so the sample is random and repeatable.
    Rows without a label or without text are left out. The bound makes the chosen ids
    small enough to send to every task.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold))
    chosen = [
        usable.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(most)
        for value in (0, 1)
    ]
    rows = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return rows.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")
