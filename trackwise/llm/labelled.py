"""Choice of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of the documents that may be learned from.

    ``learn`` is a condition on ``doc_id``.  It is applied before the join, so that
    texts held out aren't shuffled.  Rows with another label or none are left out.
    Labels grow with the documents, so both sides are always shuffled and neither is
    broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(learn & F.col("label").isin(0, 1))
    return documents.select("doc_id", "text").where(learn).join(known.hint("merge"), "doc_id")
