"""Periodic runs of words, found by string synchronising sets.

A run is a stretch of words with smallest period q that holds at least
``REPEATS`` periods and that no neighbouring word extends.  For every power of
two t, a set of positions is selected by the hashes of the t words from each
position on: position i is in the set if the least hash at i to i + t is that at i
or at i + t.  Whether it is depends on the 2t words from i on only, so equal
passages are selected alike; and no t neighbouring positions are all left out.

A run of period t to 2t - 1 therefore shows as pairs of selected positions q
apart that start with the same 2t words.  Each selected position is compared with
those up to 2t words ahead, the first equal one proposes its distance as period,
and proposals that touch are joined and extended word by word.  Passages with a
period of at most t / 4 would crowd the set.  They are known from smaller scales,
whose runs supply their periods, and take no part in the selection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import bounded, encode_texts

#: Least number of periods in a run; the selection is sure to find these.
REPEATS = 4
MIN_LENGTH = 6
FRAME_CHARS = 4_000_000
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
SCHEMA = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def joined_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring passages from their own."""
    h = first * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += second
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def selected(hashes: np.ndarray, left: np.ndarray, span: int, known: np.ndarray) -> np.ndarray:
    """The synchronising set for passages of ``span`` words; ``left`` counts the words from each position to its text's end."""
    order = np.where((left >= span) & ~known, hashes, NONE)
    least, width = order.copy(), 1
    while width < span:
        np.minimum(least[:-width], least[width:], out=least[:-width])
        width *= 2
    last = np.full_like(order, NONE)
    last[:-span] = order[span:]
    np.minimum(least, last, out=least)
    return np.flatnonzero((left >= 2 * span) & (least != NONE) & ((least == order) | (least == last)))


def proposals(places: np.ndarray, contexts: np.ndarray, left: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions whose next one with an equal context is ``span`` to ``2 * span - 1`` words ahead, and that distance."""
    found, distances = [], []
    searching, ahead = np.arange(len(places)), 1
    while True:
        searching = searching[searching + ahead < len(places)]
        distance = places[searching + ahead] - places[searching]
        near = distance < np.minimum(2 * span, left[searching])
        searching, distance = searching[near], distance[near]
        if not len(searching):
            break
        equal = contexts[searching] == contexts[searching + ahead]
        wanted = equal & (distance >= span)
        found.append(places[searching[wanted]])
        distances.append(distance[wanted])
        searching = searching[~equal]
        ahead += 1
    return np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int64), *distances])


def matching_steps(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, room: np.ndarray, span: int) -> np.ndarray:
    """How many words from ``at`` on, ``span`` at most and within ``room``, equal those a period later; ``step`` is 1 or -1."""
    ahead = np.arange(span)
    inside = ahead < room[:, None]
    here = np.where(inside, at[:, None] + step * ahead, 0)
    same = inside & (codes[here] == codes[np.where(inside, here + period[:, None], 0)])
    return np.where(same.all(axis=1), span, same.argmin(axis=1))


def find_runs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start in ``codes``, length and period of every run of at least ``REPEATS`` periods, in any order; no run crosses texts.

    Texts must be sorted by length, longest first.
    """
    sizes = np.diff(ends, prepend=0)
    left = np.repeat(ends, sizes) - np.arange(len(codes))
    before = np.repeat(sizes, sizes) - left
    hashes = joined_hash(codes.astype(np.uint64) + np.uint64(1), np.zeros(len(codes), np.uint64))
    runs, span = np.zeros((0, 3), np.int64), 1
    while len(sizes) and sizes[0] >= REPEATS * span:
        # Shorter texts hold no run of this scale; they come last.
        size = int(ends[np.searchsorted(-sizes, -REPEATS * span, side="right") - 1])
        hashes, left = hashes[:size], left[:size]
        small = runs[(runs[:, 1] >= span) & (REPEATS * runs[:, 2] <= span) & (runs[:, 0] < size)]
        edges = np.zeros(size + 1, np.int32)
        np.add.at(edges, small[:, 0], 1)
        np.subtract.at(edges, small[:, 0] + small[:, 1] - span + 1, 1)
        places = selected(hashes, left, span, np.cumsum(edges[:-1]) > 0)
        doubled = hashes.copy()
        doubled[:-span] = joined_hash(hashes[:-span], hashes[span:])
        at, period = proposals(places, doubled[places], left[places], span)
        if len(at):
            order = np.lexsort((at, period))
            at, period = at[order], period[order]
            new = np.concatenate([[True], (np.diff(period) != 0) | (np.diff(at) > span)])
            first, stop = at[new], at[np.concatenate([new[1:], [True]])] + 2 * span
            period = period[new]
            first = first - matching_steps(codes, first - 1, period, -1, before[first], span)
            # The last compared word has its partner a period later in the same text.
            room = left[stop - 1] - 1 - period
            stop = stop + matching_steps(codes, stop, period, 1, room, span)
            length = stop + period - first
            runs = np.concatenate([runs, np.stack([first, length, period], axis=1)[length >= REPEATS * period]])
        hashes = doubled
        span *= 2
    return runs


def text_runs(texts: pd.Series) -> pd.DataFrame:
    """The columns of ``SCHEMA`` for each text."""
    words = encode_texts(texts)
    sizes = words.ends - words.starts
    order = np.argsort(-sizes, kind="stable")
    parts = [words.codes[words.starts[i]:words.ends[i]] for i in order]
    ends = np.cumsum(sizes[order])
    runs = find_runs(np.concatenate([np.zeros(0, np.int32), *parts]), ends)
    runs = runs[runs[:, 1] >= MIN_LENGTH]
    text = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes[order])[text]
    text = order[text]
    by_text = np.lexsort((runs[:, 2], runs[:, 0], text))
    runs, text = runs[by_text], text[by_text]
    edges = np.zeros(len(words.codes) + 1, np.int64)
    start = words.starts[text] + runs[:, 0]
    np.add.at(edges, start + runs[:, 2], 1)
    np.subtract.at(edges, start + runs[:, 1], 1)
    kept = np.cumsum(edges[:-1]) == 0
    own = np.searchsorted(text, np.arange(len(texts) + 1))
    rows = []
    for i in range(len(texts)):
        here = slice(words.starts[i], words.ends[i])
        codes = words.codes[here] if own[i] == own[i + 1] else words.codes[here][kept[here]]
        found = [{"start": s, "length": n, "period": p} for s, n, p in runs[own[i]:own[i + 1]].tolist()]
        rows.append((int(sizes[i]), found, b" ".join(map(words.vocabulary.__getitem__, codes.tolist())).decode("utf-8")))
    return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``documents`` (``doc_id``, ``text``).

    ``runs`` has the start (word number), length and period of every run of at
    least four periods and six words, by start, then period.  ``collapsed`` is
    the text without the words that repeat earlier ones of a run, one space
    between words.  A NULL text gives no words, no runs and an empty text.
    Repeated rows are treated alike; other columns are ignored.  No rows are
    shuffled, and a text is never cut.
    """
    @F.pandas_udf(SCHEMA)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([text_runs(texts) for texts in bounded(batch, FRAME_CHARS)] or [text_runs(batch)], ignore_index=True)

    return documents.select("doc_id", find(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
