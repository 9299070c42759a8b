"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents carry a label; all other text is unlabelled and
may hide more of them.  A linear classifier on hashed byte n-grams minimises the
class-prior-corrected risk: the risk of calling unlabelled text clean, less the
part owed to toxic text inside it, never taken below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.samples import fold, sampled_texts
from shopflow.llm.words import WordBatch, bounded, encode_texts, lower_byte_words

BITS = 18
GRAMS = (4, 5)
#: Bounds of the training sample and of the features kept for training.
POSITIVES, UNLABELLED, SELECTED = 1_500, 4_500, 4_096
PENALTY, STEPS, RATE = 2e-4, 300, 0.05


class ToxicityModel(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def word_grams(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every n-gram of bytes of each word, its edges marked by a space."""
    data = np.frombuffer(b" " + b" ".join(vocabulary) + b" ", np.uint8)
    space = data == 32
    word = np.cumsum(space) - 1
    words, buckets = [], []
    for n in GRAMS:
        starts = len(data) - n + 1
        if starts <= 0:
            continue
        key, inner = np.zeros(starts, np.uint64), np.zeros(starts, bool)
        for i in range(n):
            key |= data[i:i + starts].astype(np.uint64) << np.uint64(8 * i)
            if 0 < i < n - 1:
                inner |= space[i:i + starts]
        whole = np.flatnonzero(~inner)
        words.append(word[whole + 1])
        buckets.append((key[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    if not vocabulary or not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(words), np.concatenate(buckets).astype(np.int64)


def text_buckets(words: WordBatch, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) of a batch, of the buckets where ``keep`` is true."""
    word, bucket = word_grams(words.vocabulary)
    if keep is not None:
        word, bucket = word[keep[bucket]], bucket[keep[bucket]]
    order = np.argsort(word, kind="stable")
    word, bucket = word[order], bucket[order]
    counts = np.bincount(word, minlength=len(words.vocabulary))
    first = np.cumsum(counts) - counts
    used = counts[words.codes] > 0
    uses = np.unique(words.text_of_word[used] * max(1, len(words.vocabulary)) + words.codes[used])
    text, code = np.divmod(uses, max(1, len(words.vocabulary)))
    sizes = counts[code]
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pairs = np.unique(np.repeat(text, sizes) << BITS | bucket[np.repeat(first[code], sizes) + offset])
    return pairs >> BITS, pairs & (1 << BITS) - 1


def fit_pu(rows: list[np.ndarray], positive: np.ndarray, prior: float) -> ToxicityModel:
    """Train on the buckets of each row; rows that are not ``positive`` are unlabelled.

    Features are first screened by the gap between their share in positive and in
    unlabelled rows; an L1 penalty then leaves only those that matter, so long
    harmless texts do not add up many small weights.
    """
    n, n_pos = len(rows), int(positive.sum())
    if n_pos == 0 or n_pos == n:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    row = np.repeat(np.arange(n, dtype=np.int32), [len(r) for r in rows])
    bucket = np.concatenate(rows)
    share = (np.bincount(bucket[positive[row]], minlength=1 << BITS) / n_pos
             - np.bincount(bucket[~positive[row]], minlength=1 << BITS) / (n - n_pos))
    chosen = np.sort(np.argsort(-np.abs(share), kind="stable")[:SELECTED])
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[bucket] >= 0
    row, feature = row[used], place[bucket[used]]
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    each = np.where(positive, prior / n_pos, 1 / (n - n_pos))
    for step in range(1, STEPS + 1):
        margin = np.clip(bias + np.bincount(row, weights[feature], n), -30, 30)
        chance = 1 / (1 + np.exp(-margin))
        clean_loss = np.logaddexp(0, margin) * each
        if clean_loss[~positive].sum() >= clean_loss[positive].sum():
            slope = each * np.where(positive, -1.0, chance)
        else:
            # The corrected risk of the clean class fell below zero: step back from overfitting.
            slope = each * np.where(positive, chance, -chance)
        gradient = np.append(np.bincount(feature, slope[row], len(chosen)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        size = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        change = size * mean / (1 - 0.9**step)
        weights = weights - change[:-1]
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - size[:-1] * PENALTY)
        bias -= change[-1]
    kept = weights != 0
    return ToxicityModel(chosen[kept], weights[kept], float(bias))


def train_toxicity(documents: DataFrame, labels: DataFrame, training: Column) -> ToxicityModel:
    """Fit on rows where ``training`` (a condition on ``doc_id``) holds.

    Positives are labelled toxic; the unlabelled sample is drawn from all
    documents.  The class prior is the toxic share of the labelled training rows.
    The sample is bounded by ``POSITIVES`` and ``UNLABELLED``.
    """
    known = labels.select("doc_id", "toxic").where(training & F.col("toxic").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    toxic = sampled_texts(documents, known.where("toxic = 1").select("doc_id", F.lit(True).alias("positive")), "positive", POSITIVES)
    others = sampled_texts(documents, documents.where(training).select("doc_id", F.lit(False).alias("positive")), "positive", UNLABELLED)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in bounded(frame["text"]):
                text, bucket = text_buckets(encode_texts(texts, lower_byte_words))
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pd.DataFrame({"positive": frame["positive"].loc[texts.index].to_numpy(), "buckets": [
                    bucket[a:b].astype("<i4").tobytes() for a, b in zip(edges, edges[1:], strict=False)]})

    sample = toxic.unionByName(others).select("positive", "text").mapInPandas(features, "positive boolean, buckets binary").toPandas()
    rows = [np.frombuffer(data, "<i4") for data in sample["buckets"]]
    return fit_pu(rows, sample["positive"].to_numpy(bool), min(max(prior, 1e-3), 0.999))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that each whole text is toxic; NULL and empty texts get the score of no evidence."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(1 << BITS)
        weights[model.buckets] = model.weights
        for batch in batches:
            for texts in bounded(batch):
                row, bucket = text_buckets(encode_texts(texts, lower_byte_words), weights != 0)
                margin = model.bias + np.bincount(row, weights[bucket], len(texts))
                yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return score(text.cast("string"))


def score_documents(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``documents`` by a model trained outside the ``held_out`` fold; other columns are ignored."""
    model = train_toxicity(documents, labels, fold(F.col("doc_id"), folds) != held_out)
    scored = documents.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                              toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
