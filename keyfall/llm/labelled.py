"""Labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id"):
    """True for the quarter of all ids whose labels no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int, label_col: str = "quality") -> DataFrame:
    """``text`` and ``label`` of at most ``max_docs`` labelled documents that are not held out.

    The documents are those with the smallest hashes of their ids, the same
    in every run.  The bound also limits what is broadcast to find them.
    """
    chosen = (labels.where(~is_held_out()).where(F.col(label_col).isNotNull())
              .select("doc_id", F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
