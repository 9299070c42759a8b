"""Byte-level BPE encoding and decoding of whole text columns by merge replay."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.merge_replay import MergeReplay
from shopflow.llm.words import bounded, encode_texts

#: The public split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLITTER = regex.compile(SPLIT)
#: Characters whose words are merged together.
FRAME_CHARS = 12_000_000


def read_ranks(rank_file: str) -> list[bytes]:
    """Token bytes by id from a rank file: one base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class ByteBpe:
    """Encodes words by the ranks of ``vocabulary``: of all neighbouring tokens whose join is a token, the lowest rank merges first."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.vocabulary = vocabulary
        ids = {token: i for i, token in enumerate(vocabulary) if token}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)])
        merges = [(ids[token[:cut]], ids[token[cut:]], i) for token, i in ids.items()
                  for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids]
        left, right, merged = np.array(merges, np.int64).T
        self.replay = MergeReplay(left, right, merged, merged)

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        data = [word.encode("utf-8") for word in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        tokens, counts = self.replay.apply(self.byte_ids[np.frombuffer(b"".join(data), np.uint8)], sizes)
        ids, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def encode_texts(self, texts: pd.Series) -> list[bytes]:
        """Ids of each whole text; its distinct words are merged once."""
        words = encode_texts(texts, SPLITTER.findall)
        encoded = self.encode(words.vocabulary)
        return [b"".join(map(encoded.__getitem__, words.codes[start:end].tolist()))
                for start, end in zip(words.starts, words.ends, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes."""
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids of each whole text as little-endian unsigned 32-bit integers; NULL and empty texts give no ids.

    Text that looks like a special token is ordinary text.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(read_ranks(rank_file))
        for batch in batches:
            for texts in bounded(batch, FRAME_CHARS):
                yield pd.Series(bpe.encode_texts(texts), dtype=object)

    return encode(text.cast("string"))


def decode_ids(ids: Column, rank_file: str) -> Column:
    """UTF-8 bytes of token ids as ``encode_text`` returns them; NULL stays NULL."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(read_ranks(rank_file))
        for batch in batches:
            yield pd.Series([None if data is None else bpe.decode(data) for data in batch], dtype=object)

    return decode(ids)


def encode_decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of every row; other columns are ignored, repeated rows stay.

    Both directions run in one pass, so each task needs one Python worker.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(read_ranks(rank_file))
        for batch in batches:
            for texts in bounded(batch, FRAME_CHARS):
                ids = bpe.encode_texts(texts)
                yield pd.DataFrame({"ids": ids, "decoded": list(map(bpe.decode, ids))})

    return documents.select("doc_id", both(F.col("text").cast("string")).alias("coded")).select("doc_id", "coded.*")
