"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Distinct fingerprints are compared exactly, in tiles, with exclusive-or and bit
counts; tile pairs whose bit counts differ by more than the allowed distance are
skipped.  Cut into b blocks of bits, two fingerprints within d bits agree in at least
b - d of them, so only those that share that many blocks meet.  Larger tables are cut
into more blocks, whose longer shared parts keep the work growing with the number of
documents instead of its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopflow.llm.components import connected_components, local_roots
from shopflow.llm.words import bounded, lower_byte_words
from shopflow.session import materialize

SEED = 42
#: Fingerprints per cell on average, and the most in one slice of a crowded cell.
CELL, SLICE = 2_048, 8_192
TILE = 512


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Each bit is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = lower_byte_words(text) if isinstance(text, str) else []
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *(np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(1, len(words) + 1)).tolist()]
    width = min(shingle, len(words))
    hashes = np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, starts[width:], strict=False)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of each whole text as a long; A-Z count as lower case."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for texts in bounded(batch):
                yield pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    return compute(text.cast("string"))


def near_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between all ``prints`` (sorted by bit count) within ``distance`` bits, thinned to a spanning star per component."""
    counts = np.bitwise_count(prints)
    roots = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        a = prints[i:i + TILE]
        reach = int(counts[i:i + TILE][-1]) + distance
        for j in range(i, len(prints), TILE):
            if counts[j] > reach:
                break
            row, column = np.nonzero(np.bitwise_count(a[:, None] ^ prints[None, j:j + TILE]) <= distance)
            ahead = row + i < column + j
            if ahead.any():
                roots = local_roots(len(prints), np.concatenate([np.arange(len(prints)), row[ahead] + i]),
                                    np.concatenate([roots, column[ahead] + j]))
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return linked, roots[linked]


def shared_masks(distance: int, blocks: int) -> list[int]:
    """Masks of which any two fingerprints within ``distance`` bits agree under at least one."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, blocks - distance)]


def enough_blocks(distance: int, nodes: int) -> int:
    """The fewest blocks whose shared bits have a value for every ``CELL`` of ``nodes`` fingerprints."""
    blocks = distance + 1
    while nodes > CELL << min(mask.bit_count() for mask in shared_masks(distance, blocks)) and blocks < 2 * distance:
        blocks += 1
    return blocks


def link_fingerprints(nodes: DataFrame, distance: int, blocks: int | None = None) -> DataFrame:
    """Links ``a``-``b`` that join exactly the ``nodes`` (``print``, ``node``; prints distinct) reachable within ``distance`` bits.

    A cell holds the fingerprints of some values of the shared bits.  A crowded cell is cut
    into slices, and every pair of slices is compared as a group of its own, so no task
    grows with a cell.  The number of ``blocks`` (more than ``distance``) changes the work, never the result.
    """
    count = nodes.count()
    cells = max(1, -(-count // CELL))
    masks = shared_masks(distance, blocks or enough_blocks(distance, count))
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("value"))
                     for i, mask in enumerate(masks)])
    rows = nodes.withColumn("key", F.explode(keys)).select(
        "print", "node", "key.block", F.pmod(F.xxhash64("key.block", "key.value"), F.lit(cells)).alias("cell"))
    slices = rows.groupBy("block", "cell").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64(F.lit("slice"), "print"), "slices").cast("int")
    met = (rows.join(slices, ["block", "cell"]).withColumn("own", own)
           .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
           .select("print", "node", "block", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["print"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(np.bitwise_count(prints), kind="stable")
        a, b = near_pairs(prints[order], distance)
        node = group["node"].to_numpy()[order]
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return met.groupBy("block", "cell", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` (smallest linked ``doc_id``) of every row of ``documents``.

    Texts without words share fingerprint zero and are linked like any others.
    Copies share a fingerprint and are compared once.  Columns besides ``doc_id``
    and ``text`` are ignored.
    """
    prints = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    components = connected_components(link_fingerprints(nodes, distance))
    of_print = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
