"""Labelled documents for fitting: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, part: int, each: int) -> DataFrame:
    """Texts of up to ``each`` labelled documents of class 0 and of class 1: text and label.

    Documents of the held-out part, without doc_id or without a label are left out. The choice
    follows a hash of doc_id, so reruns agree. The ids, at most twice ``each``, are broadcast.
    """
    usable = labels.filter(~held_out(F.col("doc_id"), parts, part) & F.col("doc_id").isNotNull())
    usable = usable.select("doc_id", F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    some = [usable.filter(F.col("label") == value).orderBy(*order).limit(each) for value in (0, 1)]
    chosen = some[0].unionByName(some[1])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").drop("doc_id")
