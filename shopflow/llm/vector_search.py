"""Exact top-k vector search by inner product over a bit-sliced index.

Components are whole numbers.  The index keeps, per component, one bitmap for each
upper bit; a query adds the bitmaps its own bits select with bitmap arithmetic and
gets the sliced scores of all rows at once.  Reading them from the most
significant slice downward finds the k-th best; rows that the dropped lower bits
could still lift above it are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per index and queries per group that meet in one task.  Rows are copied once per group of queries and
#: queries once per index, so equal sizes copy least.
BLOCK, QUERIES = 16_384, 16_384
#: Lower bits left out of the index.
DROPPED = 3


def add_bitmaps(columns: list[np.ndarray]) -> np.ndarray:
    """Bit slices of the sum over rows; each bitmap (row) of ``columns[i]`` counts 2**i."""
    total, carried = [], []
    width = columns[0].shape[1]
    while columns or carried:
        maps = np.concatenate([columns.pop(0) if columns else np.zeros((0, width), np.uint64), *carried])
        carried = []
        while len(maps) > 1:
            # Full adders turn three bitmaps of one weight into a sum and a carry, all triples at once.
            third = max(1, len(maps) // 3)
            a, b = maps[:third], maps[third:2 * third]
            c = maps[2 * third:3 * third] if len(maps) > 2 else np.zeros_like(a)
            half = a ^ b
            carried.append((a & b) | (half & c))
            maps = np.concatenate([half ^ c, maps[3 * third:]])
        total.append(maps[0] if len(maps) else np.zeros(width, np.uint64))
    return np.array(total)


class BitSlicedIndex:
    """Bitmaps of the upper bits of ``vectors`` (rows by components, int64)."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.rows = len(vectors)
        shifted = vectors - vectors.min(axis=0)
        self.bits = max(1, int(shifted.max(initial=0)).bit_length() - DROPPED)
        self.all = self.pack(np.ones((1, self.rows), bool))[0]
        shifts = DROPPED + np.arange(self.bits)
        slices = self.pack((shifted.T[:, None, :] >> shifts[None, :, None] & 1).reshape(-1, self.rows))
        # The complement bits serve negative factors.
        self.slices = np.stack([slices, slices ^ self.all]).reshape(2, vectors.shape[1], self.bits, -1)

    @staticmethod
    def pack(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags.astype(bool), axis=1, bitorder="little")
        return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    def score_slices(self, query: np.ndarray) -> np.ndarray:
        """Slices of a score that rises with the inner product."""
        factor, negative = np.abs(query), (query < 0).astype(np.int64)
        columns = [[np.zeros((0, len(self.all)), np.uint64)] for _ in range(self.bits + int(factor.max(initial=0)).bit_length())]
        for shift in range(int(factor.max(initial=0)).bit_length()):
            used = np.flatnonzero(factor >> shift & 1)
            for bit in range(self.bits):
                columns[bit + shift].append(self.slices[negative[used], used, bit])
        return add_bitmaps([np.concatenate(maps) for maps in columns])

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Row numbers that hold the ``k`` best exact scores, and few others."""
        slices = self.score_slices(query)
        above, equal, least = np.zeros_like(self.all), self.all, 0
        for bit in reversed(range(len(slices))):
            upper = equal & slices[bit]
            if int(np.bitwise_count(above | upper).sum()) >= min(k, self.rows):
                equal, least = upper, least | 1 << bit
            else:
                above, equal = above | upper, equal & ~slices[bit]
        # The dropped bits add at most this much, in units of the lowest slice kept.
        least = max(0, least - -(-((1 << DROPPED) - 1) * int(np.abs(query).sum()) // (1 << DROPPED)))
        above, equal = np.zeros_like(self.all), self.all
        for bit in reversed(range(len(slices))):
            if least >> bit & 1:
                equal = equal & slices[bit]
            else:
                above, equal = above | (equal & slices[bit]), equal & ~slices[bit]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), count=self.rows, bitorder="little"))

    def search(self, query: np.ndarray, query_id: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows other than the query's own, ties to the smaller id."""
        rows = self.candidates(query, k + 1)
        rows = rows[ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows][best], scores[best]


def quantised(embedding: Column, factor: int = 256) -> Column:
    """floor(factor * x) of every component; NULL if the vector or a component is NULL or not finite."""
    x = embedding.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * factor)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other rows for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; other columns are ignored.  A shorter
    vector counts as zero in the components it lacks.  Rows and queries meet in blocks of
    bounded size; each block passes on k rows per query.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding")).alias("v")).where("v IS NOT NULL")
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), quantised(F.col("embedding")).alias("v")).where("v IS NOT NULL")
    blocks, groups = max(1, -(-rows.count() // BLOCK)), max(1, -(-queries.count() // QUERIES))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    rows = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    queries = queries.select("*", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("part"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        for row, vector in zip(out, column, strict=True):
            row[:len(vector)] = vector
        return out

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            index, ids = BitSlicedIndex(matrix(block["v"])), block["vec_id"].to_numpy()
            for query_id, query in zip(wanted["query_id"], matrix(wanted["v"]), strict=True):
                best, scores = index.search(query, query_id, ids, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (rows.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
