"""Pack documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two in
n's binary form, none above the context length.  Each piece is a sequence of its
own: no sequence crosses documents and none needs padding.  Sequences of one
length form a bucket, from which a trainer draws batches of equal shape.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shopflow.llm.words import bounded, lower_words, spread

CONTEXT = 4096
#: Characters tokenised together; the more, the fewer words are encoded again.
FRAME_CHARS = 24_000_000
#: A Python worker keeps the ids of about this many parts of words for its next batches.
KNOWN_PARTS = 1_000_000
PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, context: int = CONTEXT) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``context`` (itself a power of two)."""
    rest = tokens % context
    return [context] * (tokens // context) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class WordIds(NamedTuple):
    """The ids of word ``i`` are ``ids[starts[i]:starts[i] + sizes[i]]``."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def of(self, words: np.ndarray) -> "WordIds":
        """Ids of the given words in turn."""
        sizes = self.sizes[words]
        return WordIds(self.ids[spread(self.starts[words], sizes)], np.cumsum(sizes) - sizes, sizes)


class WordTokenizer:
    """Token ids of words, by the tokenizers library.

    The tokenizer drops white space and never joins across it, so the ids of a
    text are those of its words in turn.  Words of plain Latin characters, which
    its normaliser only lower-cases, are cut at the tokenizer's own split pattern
    and each distinct part is encoded once; all others pass through it whole.
    """

    #: Without the capital dotted I, which becomes two characters in lower case.
    PLAIN = "^[!-~\u00c0-\u012f\u0131-\u017e]+$"

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.whole.encode_special_tokens = True
        pattern = json.loads(self.whole.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern + "|\n").findall
        self.parts = Tokenizer(self.whole.model)
        self.parts.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        self.closes = np.zeros(self.whole.get_vocab_size(), bool)
        self.closes[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_new(self, parts: list[str]) -> None:
        """Add the ids of ``parts`` to the known ones; a part's last token, and no other, carries the end-of-word mark."""
        joined = [" ".join(parts[i:i + 500]) for i in range(0, len(parts), 500)]
        encoded = self.parts.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(e.ids, "<u4") for e in encoded]])
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        data = ids.tobytes()
        self.known.update(zip(parts, [data[start:end] for start, end in zip([0, *ends], ends, strict=False)], strict=True))

    def encode_parts(self, parts: list[str], others: list[str]) -> WordIds:
        """Ids of each part, then of each other word."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        self.encode_new([part for part in parts if part not in self.known])
        rows = [*map(self.known.__getitem__, parts)]
        rows += [np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in others]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        return WordIds(np.frombuffer(b"".join(rows), "<u4"), np.cumsum(sizes) - sizes, sizes)

    def encode(self, vocabulary: pa.Array) -> WordIds:
        """Ids of each word."""
        plain = pc.match_substring_regex(vocabulary, self.PLAIN)
        lower = pc.utf8_lower(vocabulary.filter(plain))
        # Most words are all letters and stay whole.  The others are cut in one pass; a line break ends each.
        mixed = pc.invert(pc.match_substring_regex(lower, "^\\pL+$"))
        pieces = pa.array(self.split("\n".join([*lower.filter(mixed).to_pylist(), ""])), lower.type)
        inside = pc.not_equal(pieces, "\n")
        breaks = np.flatnonzero(~inside.to_numpy(zero_copy_only=False))
        is_mixed, cuts = mixed.to_numpy(zero_copy_only=False), np.ones(len(lower), np.int64)
        cuts[is_mixed] = np.diff(breaks, prepend=-1) - 1
        parts = pa.concat_arrays([lower.filter(pc.invert(mixed)), pieces.filter(inside)]).dictionary_encode()
        places = np.empty(cuts.sum(), np.int64)
        places[np.argsort(np.repeat(is_mixed, cuts), kind="stable")] = parts.indices.to_numpy()
        others = vocabulary.filter(pc.invert(plain)).to_pylist()
        known = self.encode_parts(parts.dictionary.to_pylist(), others)
        # Every word as a row of parts; a word that was encoded whole is one part.
        is_plain, counts = plain.to_numpy(zero_copy_only=False), np.ones(len(vocabulary), np.int64)
        counts[is_plain] = cuts
        rows = np.empty(counts.sum(), np.int64)
        of_plain = np.repeat(is_plain, counts)
        rows[of_plain], rows[~of_plain] = places, len(parts.dictionary) + np.arange(len(others))
        in_turn = known.of(rows)
        ends = np.concatenate([[0], np.cumsum(in_turn.sizes)])[np.cumsum(counts)]
        sizes = np.diff(ends, prepend=0)
        return WordIds(in_turn.ids, ends - sizes, sizes)


@cache
def tokenizer_of(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer per Python worker, which serves many tasks."""
    return WordTokenizer(tokenizer_file)


def pack_power_of_two(documents: DataFrame, tokenizer_file: str, end_id: int = 2, context: int = CONTEXT) -> DataFrame:
    """Sequences of the whole texts: one row per piece with its token ``ids``, ``bucket`` and ``sequence_id``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends in ``end_id``, so a NULL or empty text gives one piece of one
    token.  Repeated rows are packed once each.  ``ids`` holds little-endian
    unsigned 32-bit integers.  ``start`` counts the document's tokens before the
    piece.  No rows are shuffled.
    """
    if context & (context - 1):
        raise ValueError("the context length must be a power of two")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(tokenizer_file)
        for frame in frames:
            keys = frame["doc_id"]
            for texts in bounded(frame["text"], FRAME_CHARS):
                vocabulary, codes, ends = lower_words(texts)
                encoded = tokenizer.encode(vocabulary)
                end = np.array([end_id], "<u4").tobytes()
                rows = []
                for doc_id, first, last in zip(keys.loc[texts.index], [0, *ends], ends, strict=False):
                    ids = encoded.of(codes[first:last]).ids.tobytes() + end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, context):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, PIECES_SCHEMA)
    return pieces.select("*", F.col("length").alias("bucket"), F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))
