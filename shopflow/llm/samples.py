"""Folds and bounded training samples that depend on nothing but the document's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``: the same document always falls into the same fold."""
    return (F.crc32(doc_id.cast("long").cast("string").cast("binary")) % folds).cast("int")


def sampled_texts(documents: DataFrame, rows: DataFrame, group: str, size: int) -> DataFrame:
    """At most ``size`` of ``rows`` (``doc_id``, ``group`` and others) per group value, by hashed id, with their whole texts.

    The choice reads ids only.  A group is first thinned to the share of hashes that
    holds about twice ``size`` of its rows, so no task sorts a large group.  The
    chosen ids, ``size`` per group at most, are broadcast to fetch the texts.
    """
    shares = rows.groupBy(group).agg(((2 * size + 100) / F.count("*")).alias("share"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (rows.join(F.broadcast(shares), group).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
              .withColumn("place", place).where(F.col("place") <= size).drop("share", "place"))
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
