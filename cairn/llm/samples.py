"""Bounded, reproducible training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with their ``label``, picked by a hash of doc_id.

    The picked labels are few by construction, so they are broadcast and no text is shuffled.
    """
    picked = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64(F.lit(3), "doc_id")).limit(rows)
    return docs.join(F.broadcast(picked), "doc_id")
