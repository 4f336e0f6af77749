"""Labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 60_000


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents that no model may learn from: crc32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def training_rows(labels: DataFrame, label: str, most: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of at most ``most`` documents outside the held-out fold.

    Above that number the documents with the lowest hash of their id are taken, the same ones in
    every run. Rows with a null id or label, and ids with several labels, are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
    one_each = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).alias("_most"))
    usable = one_each.where(F.col("label") == F.col("_most")).drop("_most")
    return usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
