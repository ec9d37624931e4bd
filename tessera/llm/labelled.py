"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, chosen: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (``doc_id, text, label``), picked by a hash of their id.

    ``chosen`` is a condition on ``doc_id``.  Of several labels of one document the highest counts.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).where(chosen) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
