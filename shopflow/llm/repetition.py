"""Quality rules on repetition inside a text, from a suffix array over its words.

Prefix doubling sorts the suffixes of all texts of a batch at once.  A suffix's
deepest longest-common-prefix interval gives the longest passage that starts
there and occurs again in the same text; the union of these spans is the
repeated part.  A text is kept if the repeated share and the longest repeat stay
under their limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import WordBatch, bounded, encode_texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_WINDOW_PERCENT = 20
#: A repeat counts towards the covered share from this many words on; ordinary texts repeat up to about 13.
MIN_REPEAT = 16
#: Below the share of ``MAX_WINDOW_PERCENT``, which short repeats count towards too.
MAX_COVERED = 0.1
#: Two such passages are a fifth of a text of 300 words.
MAX_REPEAT = 30
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "covered double, longest_repeat long, kept boolean")


def repeat_lengths(words: WordBatch) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs again in its text."""
    n = len(words.codes)
    longest = np.zeros(n, np.int64)
    if n == 0:
        return longest
    text = words.text_of_word
    end = words.ends[text]
    key = text * max(1, len(words.vocabulary)) + words.codes
    suffixes = np.argsort(key, kind="stable")
    slots = np.arange(n)
    key = key[suffixes]
    rank = np.empty(n, np.int64)
    ranks = []
    span = 1
    while len(slots):
        # Each group of equal keys takes its first slot as rank; groups of one are settled.
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        here = suffixes[slots]
        rank[here] = first
        ranks.append(rank.copy())
        slots = slots[~(new & np.concatenate([new[1:], [True]]))]
        here = suffixes[slots]
        ahead = here + span
        second = np.where(ahead < end[here], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[here] * (n + 1) + second
        order = np.argsort(key, kind="stable")
        suffixes[slots], key = here[order], key[order]
        span *= 2
    # Neighbours in the suffix array share their longest common prefix with no closer suffix.
    pairs = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    stop, common = end[a], np.zeros(len(pairs), np.int64)
    for level in reversed(range(len(ranks))):
        i, j = a + common, b + common
        inside = (i < stop) & (j < stop)
        same = inside & (ranks[level][np.minimum(i, n - 1)] == ranks[level][np.minimum(j, n - 1)])
        common += same * (1 << level)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered_words(lengths: np.ndarray) -> np.ndarray:
    """Whether each word lies in one of the spans that start at word i and are ``lengths[i]`` long."""
    change = np.zeros(len(lengths) + 1, np.int64)
    change[:-1] += lengths > 0
    np.subtract.at(change, np.flatnonzero(lengths) + lengths[lengths > 0], 1)
    return np.cumsum(change[:-1]) > 0


def text_measures(texts: pd.Series) -> pd.DataFrame:
    """The columns of ``SCHEMA`` for each text."""
    words = encode_texts(texts)
    n_words = words.ends - words.starts
    longest = repeat_lengths(words)
    repeated = words.sums(covered_words(np.where(longest >= WINDOW, WINDOW, 0)))
    covered = words.sums(covered_words(np.where(longest >= MIN_REPEAT, longest, 0))) / np.maximum(n_words, 1)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.text_of_word, longest)
    chars, symbols, lines = [], [], []
    for text in texts:
        text = text if isinstance(text, str) else ""
        data = text.encode("utf-8")
        chars.append(len(text) - (len(data) - len(data.translate(None, SPACES))))
        symbols.append(len(data) - len(data.translate(None, SYMBOLS)))
        filled = [line for line in data.split(b"\n") if line.strip()]
        lines.append(len(filled) - len(set(filled)))
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_WINDOW_PERCENT * n_words)
    return pd.DataFrame({
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines, "n_repeat_words": repeated,
        "base_failed": failed, "covered": covered, "longest_repeat": most,
        "kept": ~failed & (covered <= MAX_COVERED) & (most <= MAX_REPEAT)})


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every whole text, one row per row of ``documents`` (``doc_id``, ``text``).

    NULL and empty texts have no words and are not kept.  Repeated rows are
    judged alike; other columns are ignored.  No rows are shuffled.
    """
    @F.pandas_udf(SCHEMA)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(text_measures, bounded(batch))

    judged = documents.select("doc_id", measure(F.col("text").cast("string")).alias("measures"))
    return judged.select("doc_id", "measures.*")
