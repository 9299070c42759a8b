"""Words of a batch of texts as integer codes, so that per-word work runs once per distinct word.

A word is a run of characters other than the space and U+0009..U+000D.  Natural
text repeats its words: a batch of several thousand documents holds about a
tenth as many distinct words as words.  Whatever is costly per word (hashing,
tokenising, scoring) is done on the distinct ones and spread by code.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_CHARS = 8_000_000


class WordBatch(NamedTuple):
    """``codes[starts[i]:ends[i]]`` are the words of text ``i`` as positions in ``vocabulary``."""

    vocabulary: list
    codes: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), self.ends - self.starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of ``values``, which has one row per word of the batch."""
        total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, axis=0, out=total[1:])
        return total[self.ends] - total[self.starts]


def byte_words(text: str) -> list[bytes]:
    """Words as UTF-8; bytes.split cuts exactly at the space and U+0009..U+000D."""
    return text.encode("utf-8").split()


def lower_byte_words(text: str) -> list[bytes]:
    """Words with A-Z lower-cased and all other characters as they are."""
    return text.encode("utf-8").lower().split()


def encode_texts(texts: Iterable[str | None], split: Callable[[str], list] = byte_words) -> WordBatch:
    """Codes of the whole texts; a NULL text has no words."""
    index: defaultdict = defaultdict(count().__next__)
    parts, sizes = [np.zeros(0, np.int32)], []
    for text in texts:
        words = split(text) if isinstance(text, str) else []
        parts.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        sizes.append(len(words))
    return WordBatch(list(index), np.concatenate(parts), np.cumsum(sizes, dtype=np.int64))


def lower_words(texts: pd.Series) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What ``encode_texts`` gives for ``lower_byte_words``, with the vocabulary as Arrow text.

    Splitting and coding run inside Arrow, which takes less than half the time and
    suits callers that need no Python object per word.
    """
    found = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string(), from_pandas=True)).fill_null(""))
    words, offsets = found.values, found.offsets.to_numpy()
    # White space at the edges of a text leaves empty words.
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[offsets[1:]].astype(np.int64)
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), ends


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]`` to ``starts[i] + sizes[i] - 1`` of every i in turn."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def bounded(texts: pd.Series, chars: int = BATCH_CHARS) -> Iterator[pd.Series]:
    """Cut a series of texts into series of about ``chars`` characters, so memory follows the text, not the row count.

    A longer text stands alone; none is cut.
    """
    sizes = texts.str.len().fillna(0).to_numpy(np.int64) if len(texts) else np.zeros(0, np.int64)
    group = np.cumsum(sizes) // chars
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    for start, stop in zip(edges, edges[1:], strict=False):
        if stop > start:
            yield texts.iloc[start:stop]


@contextmanager
def arrow_batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """While open, rows go to Python in batches of about ``size`` bytes, so a task's memory follows neither row count nor text length."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
