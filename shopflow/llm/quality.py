"""Text quality by ordinal cumulative-link regression on graded ratings.

One vector of hashed-text weights gives a text's position on a scale; ordered
thresholds cut the scale into grades.  The model returns the expected grade and
the chance of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.samples import fold, sampled_texts
from shopflow.llm.words import WordBatch, bounded, encode_texts

BITS = 14
#: Bucket of the feature "this word repeats the one before it".
REPEATED = 0
#: Bound of the labelled training sample.
SAMPLE = 6_000
STEPS, RATE, PENALTY, SCALE = 300, 0.1, 1e-5, 10.0


class QualityModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def word_buckets(vocabulary: list[bytes]) -> np.ndarray:
    """Two buckets per word: its hash and that of its last two bytes."""
    mask = (1 << BITS) - 1
    pairs = [(zlib.crc32(word) & mask, zlib.crc32(word[-2:], 1) & mask) for word in vocabulary]
    return np.maximum(1, np.array(pairs, np.int64).reshape(-1, 2))


def repeats(words: WordBatch) -> np.ndarray:
    """Whether each word equals the word before it in its text."""
    same = np.zeros(len(words.codes), bool)
    same[1:] = words.codes[1:] == words.codes[:-1]
    same[words.starts[words.starts < len(same)]] = False
    return same


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray) -> QualityModel:
    """Maximise the likelihood of ``grades`` 0..K; entry i adds ``values[i]`` at ``buckets[i]`` to text ``rows[i]``.

    Thresholds are the first one plus positive steps, so they stay ordered.
    """
    n, top = len(grades), max(1, int(grades.max(initial=1)))
    above = np.array([(grades > k).mean() if n else 0.5 for k in range(top)]).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(-np.log(above / (1 - above)) + 1e-3 * np.arange(top))
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    state = np.concatenate([np.zeros(1 << BITS), shape])
    mean, square = np.zeros_like(state), np.zeros_like(state)

    def cut(shape: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))

    for step in range(1, STEPS + 1 if n else 1):
        weights, thresholds = state[:1 << BITS], cut(state[1 << BITS:])
        place = np.bincount(rows, weights[buckets] * values, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low = 1 / (1 + np.exp(-np.clip(edges[grades] - place, -40, 40)))
        high = 1 / (1 + np.exp(-np.clip(edges[grades + 1] - place, -40, 40)))
        chance = np.maximum(high - low, 1e-12)
        low_slope, high_slope = low * (1 - low) / chance / n, high * (1 - high) / chance / n
        by_text = high_slope - low_slope
        by_edge = np.bincount(grades, low_slope, top + 1)[1:] - np.bincount(grades, high_slope, top + 1)[:top]
        by_shape = np.cumsum(by_edge[::-1])[::-1] * np.concatenate([[1.0], np.exp(state[(1 << BITS) + 1:])])
        gradient = np.concatenate([np.bincount(buckets, by_text[rows] * values, 1 << BITS) + PENALTY * weights, by_shape])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        state = state - RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return QualityModel(state[:1 << BITS], cut(state[1 << BITS:]))


def train_quality(documents: DataFrame, ratings: DataFrame) -> QualityModel:
    """Fit on at most ``SAMPLE`` of ``ratings`` (``doc_id``, integer ``grade`` from 0), chosen by hashed id."""
    rated = ratings.where("grade >= 0").select("doc_id", F.col("grade").cast("long"), F.lit(0).alias("all"))
    sample = sampled_texts(documents, rated, "all", SAMPLE).select("grade", "text")

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in bounded(frame["text"]):
                words = encode_texts(texts)
                by_word, same = word_buckets(words.vocabulary), repeats(words)
                grades, rows = frame["grade"].loc[texts.index].to_numpy(), []
                for first, last in zip(words.starts, words.ends, strict=True):
                    counts = np.bincount(by_word[words.codes[first:last]].ravel(), minlength=1 << BITS)
                    counts[REPEATED] = same[first:last].sum()
                    used = np.flatnonzero(counts)
                    rows.append((used.astype("<i4").tobytes(), (SCALE * counts[used] / max(1, last - first)).astype("<f4").tobytes()))
                yield pd.DataFrame(rows, columns=["buckets", "values"]).assign(grade=grades)[["grade", "buckets", "values"]]

    table = sample.mapInPandas(features, "grade long, buckets binary, values binary").toPandas()
    buckets = [np.frombuffer(data, "<i4") for data in table["buckets"]]
    rows = np.repeat(np.arange(len(table)), np.array([len(b) for b in buckets], np.int64))
    values = [np.frombuffer(data, "<f4") for data in table["values"]]
    return fit_ordinal(rows, np.concatenate([np.zeros(0, np.int64), *buckets]), np.concatenate([np.zeros(0), *values]),
                       table["grade"].to_numpy(np.int64))


def quality_grade(text: Column, model: QualityModel, least: int = 1) -> Column:
    """``expected_grade`` and ``tail`` (the chance of grade ``least`` or better) of each whole text.

    Texts without a word get grade 0 and tail 0.
    """
    @F.pandas_udf("expected_grade double, tail double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in bounded(batch):
                words = encode_texts(texts)
                by_word = model.weights[word_buckets(words.vocabulary)].sum(axis=1)
                total = words.sums(by_word[words.codes] + model.weights[REPEATED] * repeats(words))
                size = words.ends - words.starts
                place = SCALE * total / np.maximum(size, 1)
                reach = 1 / (1 + np.exp(np.clip(model.thresholds[None, :] - place[:, None], -500, 500)))
                reach[size == 0] = 0
                yield pd.DataFrame({"expected_grade": reach.sum(axis=1), "tail": reach[:, min(least, reach.shape[1]) - 1]})

    return grade(text.cast("string"))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Graded ratings: 0 for poor text, 1 for sound but toxic text, 2 for sound and clean text."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade IS NOT NULL")


def grade_documents(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 0, threshold: float = 0.5) -> DataFrame:
    """Grade every row of ``documents``; ``kept`` where grade 1 or better is at least ``threshold`` likely.

    The ``held_out`` fold is never trained on, so its rows measure accuracy.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    model = train_quality(documents, ratings_from_labels(labels).where(fold(F.col("doc_id"), folds) != held_out))
    graded = documents.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                              quality_grade(F.col("text"), model).alias("result"))
    return graded.select("doc_id", "held_out", "result.*", (F.col("result.tail") >= threshold).alias("kept"))
