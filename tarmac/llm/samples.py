"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(rows: DataFrame, labels: DataFrame, doc_id: str, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``rows`` with their non-null ``label`` as 0 or 1,
    in an order that depends on nothing but the id. An id that is labelled
    twice counts as its larger label."""
    marks = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id"))
             .agg(F.max(F.col(label).cast("int")).alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    # The sample is bounded by max_rows, so every task can hold its ids and labels.
    return rows.join(F.broadcast(marks), rows[doc_id] == F.col("_id")).drop("_id").withColumnRenamed("_label", "label")
