"""Language identification by segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's probability in a language is the sum over all ways to cut it into pieces,
found by the forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.samples import fold, sampled_texts
from shopflow.llm.words import bounded, encode_texts

#: Bound of the training sample, in documents per language.
SAMPLE = 1_000
#: Words scored together, and their characters, padding included.
GROUP, GROUP_CHARS = 16_384, 1 << 20
#: Probability of a character that no piece covers.
UNKNOWN = 1e-7
#: Factor per character that keeps products in range; it is the same in all languages and cancels out.
LIFT = 12.0
#: Characters after which what is left of the drift is taken out, per word and language.
SETTLE = 32
BASE = np.uint64(0x100000001B3)
FRAME_CHARS = 24_000_000


class LanguageModel(NamedTuple):
    """``chances[i]`` has the lifted probability of the piece with hash ``hashes[i]`` per language; the last row is for unknown ones."""

    languages: list[str]
    hashes: np.ndarray
    sizes: np.ndarray
    chances: np.ndarray


def code_points(texts: list[str], width: int) -> np.ndarray:
    """Characters as a matrix, padded by zeros."""
    return np.array(texts, f"<U{width}").view("<u4").reshape(len(texts), width)


def prefix_hashes(chars: np.ndarray) -> list[np.ndarray]:
    """Rolling hash of every prefix, by its length."""
    hashes = [np.zeros(len(chars), np.uint64)]
    for i in range(chars.shape[1]):
        hashes.append(hashes[-1] * BASE + chars[:, i].astype(np.uint64) + np.uint64(1))
    return hashes


def build_model(pieces: list[str], languages: list[str], counts: np.ndarray, smoothing: float = 0.5) -> LanguageModel:
    """Probabilities from the ``counts`` of each piece (rows) in each language (columns)."""
    sizes = np.array([len(piece) for piece in pieces])
    hashes = np.zeros(len(pieces), np.uint64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        hashes[at] = prefix_hashes(code_points([pieces[i] for i in at], int(size)))[-1]
    chances = (counts + smoothing) / (counts.sum(axis=0) + smoothing * len(pieces)) * LIFT ** sizes[:, None]
    order = np.argsort(hashes)
    unknown = np.full((1, len(languages)), UNKNOWN * LIFT)
    return LanguageModel(languages, hashes[order], sizes[order], np.concatenate([chances[order], unknown]))


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Natural logarithm of each whole word's probability per language, less a part that all languages share."""
    marked = ["▁" + word for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    total = np.zeros((len(words), len(model.languages)))
    order = np.argsort(-lengths, kind="stable")
    longest = int(model.sizes.max(initial=1))
    by_size = [np.flatnonzero(model.sizes == size) for size in range(longest + 1)]
    powers = [np.uint64(pow(int(BASE), size, 1 << 64)) for size in range(longest + 1)]
    start = 0
    while start < len(order):
        width = int(lengths[order[start]])
        group = order[start:start + max(1, min(GROUP, GROUP_CHARS // width))]
        start += len(group)
        hashes = prefix_hashes(code_points([marked[i] for i in group], width))
        # Sums over all segmentations up to each of the last characters; no piece reaches further back.
        forward = deque([np.ones((len(group), len(model.languages)))], maxlen=longest)
        drift = np.zeros((len(group), len(model.languages)))
        for end in range(1, width + 1):
            # Longer words come first, so those that reach this far are the first rows.
            active = int(np.searchsorted(-lengths[group], -end, side="right"))
            reached = np.zeros((active, len(model.languages)))
            for size in range(1, min(end, longest) + 1):
                known = model.hashes[by_size[size]]
                if not len(known) and size > 1:
                    continue
                piece = hashes[end][:active] - hashes[end - size][:active] * powers[size]
                at = np.minimum(np.searchsorted(known, piece), max(0, len(known) - 1))
                found = known[at] == piece if len(known) else np.zeros(active, bool)
                if size == 1:
                    row = np.where(found, by_size[1][at] if len(known) else 0, len(model.chances) - 1)
                    reached += forward[-1][:active] * model.chances[row]
                else:
                    hit = np.flatnonzero(found)
                    reached[hit] += forward[-size][hit] * model.chances[by_size[size][at[hit]]]
            forward.append(reached)
            ended = int(np.searchsorted(-lengths[group], -end, side="left"))
            total[group[ended:active]] = np.log(reached[ended:]) + drift[ended:active]
            if end % SETTLE == 0:
                factor = reached.copy()
                drift[:active] += np.log(factor)
                for sums in forward:
                    sums[:active] /= factor
    return total


def train_language(documents: DataFrame, vocabulary_file: str, training: Column) -> LanguageModel:
    """Count pieces per language in at most ``SAMPLE`` documents of each, among rows where ``training`` holds.

    The tokenizer of the vocabulary cuts each distinct word once; the counts that
    reach the Spark driver are bounded by pieces times languages.
    """
    rows = documents.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.col("lang").cast("string").alias("lang"))
    sample = sampled_texts(documents, rows, "lang", SAMPLE).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        tokenizer = SentencePieceProcessor(model_file=vocabulary_file)
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for some in bounded(texts):
                    words = encode_texts(some, str.split)
                    uses = np.bincount(words.codes, minlength=len(words.vocabulary))
                    ids = tokenizer.encode(words.vocabulary, num_threads=1)
                    flat = np.fromiter((i for each in ids for i in each), np.int64)
                    counts = np.bincount(flat, np.repeat(uses, [len(each) for each in ids])) if len(flat) else np.zeros(0)
                    used = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "piece": used, "n": counts[used].astype(np.int64)})

    counted = (sample.mapInPandas(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
               .toPandas())
    return model_from_counts(vocabulary_file, counted)


def model_from_counts(vocabulary_file: str, counted: pd.DataFrame) -> LanguageModel:
    """Model from rows of ``lang``, ``piece`` (its id) and ``n``."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_file=vocabulary_file)
    ids = [i for i in range(tokenizer.get_piece_size()) if not (
        tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_byte(i))]
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((tokenizer.get_piece_size(), len(languages)))
    counts[counted["piece"].to_numpy(np.int64), np.searchsorted(languages, counted["lang"])] = counted["n"]
    return build_model([tokenizer.id_to_piece(i) for i in ids], languages, counts[ids])


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred``, its posterior ``score`` and ``word_share`` for each whole text, all languages equally likely beforehand.

    ``word_share`` is the part of the words with letters that are likelier in that
    language than in any other; unlike the posterior it tells mixed texts from pure
    ones.  A text that is NULL or has no letter, or any text when no language was
    learned, gives ``und`` with zeros.  Ties go to the first language by name.
    """
    @F.pandas_udf("lang_pred string, score double, word_share double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for texts in bounded(batch, FRAME_CHARS):
                words = encode_texts(texts, str.split)
                letters = np.fromiter((any(map(str.isalpha, word)) for word in words.vocabulary), bool, len(words.vocabulary))
                known = (words.sums(letters[words.codes]) > 0) & (len(model.languages) > 0)
                if not known.any():
                    yield pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "word_share": 0.0})
                    continue
                by_word = word_scores(words.vocabulary, model)
                total = np.stack([words.sums(by_word[words.codes, i]) for i in range(len(model.languages))], axis=1)
                best = np.where(known, total.argmax(axis=1), len(model.languages))
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                filled = letters[words.codes]
                own = words.sums(filled & (by_word.argmax(axis=1)[words.codes] == best[words.text_of_word]))
                yield pd.DataFrame({"lang_pred": names[best], "score": np.where(known, share, 0.0),
                                    "word_share": np.where(known, own / np.maximum(words.sums(filled), 1), 0.0)})

    return predict(text.cast("string"))


def identify_languages(documents: DataFrame, vocabulary_file: str, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of every row by a model trained outside the ``held_out`` fold; other columns are ignored."""
    model = train_language(documents, vocabulary_file, fold(F.col("doc_id"), folds) != held_out)
    return documents.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                            language(F.col("text"), model).alias("result")).select("doc_id", "held_out", "result.*")
