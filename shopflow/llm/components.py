"""Connected components of a large, sparse graph by star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index of each of ``size`` items' component under the links ``a[i]``-``b[i]``."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[a], roots[b])
        merged = roots.copy()
        np.minimum.at(merged, roots[a], low)
        np.minimum.at(merged, roots[b], low)
        merged = np.minimum(merged, merged[merged])
        while (merged != merged[merged]).any():
            merged = merged[merged]
        merged = merged[roots]
        if (merged == roots).all():
            return roots
        roots = merged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``, both long).

    Each pass ties all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones; passes grow with the logarithm of the
    longest chain.  Minima are aggregated before the shuffle and joined back, so a
    node with very many links is never gathered in one task.  Nodes without a link
    to another are absent.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(smaller.where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
