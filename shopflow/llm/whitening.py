"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, less their mean, are the rows of a matrix X that stays
distributed.  Each step multiplies X by a short vector and the result by X
transposed, in one pass over blocks of rows; only vectors as long as an embedding
reach the Spark driver.  The long left vectors u are never stored: each is X w for a
short w, which the step keeps, and their products follow from those of the
short vectors.  So both sides are reorthogonalised in full.  The singular values
and right vectors of the small bidiagonal matrix give the components and
their deviations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.vector_search import quantised
from shopflow.session import materialize

BLOCK_ROWS = 8_192
#: Rows to a task in each pass, about.
TASK_ROWS = 65_536
#: Up to this many dimensions the bidiagonalisation runs to its end, beyond it until the components stand still.
WHOLE = 128
STILL = 1e-13


class Whitening(NamedTuple):
    """``components`` are rows of unit length by falling ``variances``; ``total`` is the variance of all dimensions, ``sums`` over the ``n`` vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_vectors(embedding: Column, width: int) -> Column:
    """``quantised`` components, with zeros for those that a shorter vector lacks."""
    x = quantised(embedding)
    return F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x)))


def summed(blocks: RDD, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over the matrices of all blocks, added up in a tree."""
    def add(rows: Iterator) -> Iterator[np.ndarray]:
        total = None
        for width, data in rows:
            value = part(np.frombuffer(data, "<i8").reshape(-1, width))
            total = value if total is None else total + value
        if total is not None:
            yield total

    return blocks.mapPartitions(add).treeReduce(np.add, max(2, math.ceil(math.log(max(2, blocks.getNumPartitions()), 64))))


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, largest first, and right singular vectors (rows) of X, where ``product(y)`` is X transposed times X y."""
    rng = np.random.default_rng(0)

    def apart(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - others.T @ (others @ vector)
        return vector

    right = np.zeros((0, width))
    short, image = np.zeros((2, 0, width))
    matrix = np.zeros((width, width))
    v, before, scale = rng.standard_normal(width), 0.0, 0.0
    # Whether the step starts from a random direction, and how many have.
    fresh, starts = True, 1
    for step in range(width):
        v = apart(v, right)
        right = np.vstack([right, v / np.linalg.norm(v)])
        y = right[-1] - (before * short[-1] if step else 0)
        z = product(y)
        for _ in range(2):
            # Products of the left vectors X w with X y.
            shares = short @ z
            y, z = y - shares @ short, z - shares @ image
        length = math.sqrt(max(0.0, y @ z))
        scale = max(scale, length)
        if length <= 1e-12 * scale or length == 0:
            # All that is left of X, seen from a random direction, is zero.
            if fresh:
                break
            short, image = (np.vstack([m, np.zeros(width)]) for m in (short, image))
            v, before, fresh, starts = rng.standard_normal(width), 0.0, True, starts + 1
            continue
        short, image = np.vstack([short, y / length]), np.vstack([image, z / length])
        matrix[step, step] = length
        v = apart(image[-1] - length * right[-1], right)
        before, fresh = float(np.linalg.norm(v)), False
        if step + 1 == width:
            break
        if before <= 1e-12 * scale:
            v, before, fresh, starts = rng.standard_normal(width), 0.0, True, starts + 1
        matrix[step, step + 1] = before
        if width > WHOLE and starts == 1 and step >= wanted:
            left, values, _ = np.linalg.svd(matrix[:step + 1, :step + 1])
            if (before * np.abs(left[-1, :wanted]) <= STILL * values[0]).all():
                break
    size = len(right)
    _, values, mixed = np.linalg.svd(matrix[:size, :size])
    return values, mixed @ right


def fit_whitening(vectors: DataFrame, width: int, wanted: int = 4) -> Whitening | None:
    """Components of the distinct vectors of ``vectors`` (column ``x``, each ``width`` long); None if there are none.

    Directions without variance are no components, so there may be fewer than ``wanted``.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK_ROWS):
                yield pd.DataFrame({"width": [width], "data": [np.stack(frame["x"].iloc[start:start + BLOCK_ROWS]).astype("<i8").tobytes()]})

    stored = materialize(vectors.select("x").distinct().mapInPandas(pack, "width int, data binary"))
    n = stored.agg(F.sum(F.octet_length("data")) / (8 * width)).first()[0] if width else None
    if not n:
        return None
    n = int(n)
    blocks = stored.rdd.coalesce(max(1, n // TASK_ROWS, min(stored.sparkSession.sparkContext.defaultParallelism, n // BLOCK_ROWS)))
    sums = summed(blocks, lambda x: x.sum(axis=0).astype(object))
    mean = np.array([s / n for s in sums])
    total = float(summed(blocks, lambda x: np.square(x - mean).sum())) / n

    def product(y: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ y)
        return summed(blocks, both)

    values, components = bidiagonalise(product, width, wanted)
    variances = np.square(values) / n
    used = np.flatnonzero(variances[:wanted] > 1e-12 * total)
    components, variances = components[used], variances[used]

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ components.T / np.sqrt(variances)
        return white.T @ white

    error = np.abs(summed(blocks, covariance) / n - np.eye(len(used))).max(initial=0.0) if len(used) else 0.0
    return Whitening(n, [int(s) for s in sums], components, variances, total, float(error))


def whiten(embeddings: DataFrame, wanted: int = 4) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are NULL or hold a NULL or non-finite component are dropped; a
    shorter vector counts as zero in the components it lacks.  The components
    are those of the distinct quantised vectors, so copies don't weigh more;
    every row is whitened, repeated ones too.  ``deviation`` is the exact squared
    distance to the mean, times n squared.  Where all vectors are equal there is no component and no row.
    """
    valid = embeddings.where(quantised(F.col("embedding")).isNotNull())
    width = valid.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = valid.select("vec_id", whole_vectors(F.col("embedding"), width).alias("x"))
    model = fit_whitening(rows, width, wanted)
    if model is None or not len(model.variances):
        return rows.where(F.lit(False)).select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))])
    mean = np.array([s / model.n for s in model.sums])

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ model.components.T / np.sqrt(model.variances)) if len(x) else [])

    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    distances = F.zip_with("x", sums, lambda x, s: (x * model.n - s) * (x * model.n - s))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda a, b: a + b)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (rows.select("vec_id", deviation.alias("deviation"), project("x").alias("white"))
            .select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
