"""Language-model scores by a hashed maximum-entropy model with a class-factored softmax.

A word's class is its ending, its group within the class a hash of the whole word.  The
chance of a word is that of its class given the words before it, times that of its group
within the class given the same words, times its share of the group's training tokens.
Groups number in proportion to the corpus's distinct words.  Both softmaxes are factored
along Huffman trees: a group is the outcome of about as many binary choices as its
frequency has bits, and without any feature its chance is about its frequency.
Hashed n-gram and skip features add up to the logit of every choice; their weights
are trained by gradient steps inside tasks, whose changes are averaged between rounds.

Documents are stored as chunks of word codes, each with the corpus counts of its own
words only, so no task holds the whole vocabulary.  The words of a chunk are counted
in parts by hash, packed as arrays, not as rows.
"""

from __future__ import annotations

import heapq
import math
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopflow.llm.samples import fold
from shopflow.llm.words import arrow_batch_bytes, bounded, lower_words
from shopflow.session import checkpoint_dir

#: Characters to a chunk; a task holds the arrays of one chunk at a time.
FRAME_CHARS = 4_000_000
#: Distinct words to a group and to a weight, about, and entries of words to a part.
GROUP_WORDS, WEIGHT_WORDS, PART_WORDS = 512, 2, 1 << 19
#: Classes, as bits of a word's key, and least groups to a class, as a power of two.
CLASS_BITS, LEAST_GROUPS = 6, 7
#: A small vocabulary still makes many pairs of words: least weights, as a power of two.
LEAST_BITS = 20
FEATURES = 3
MINIBATCH, RATE, DAMPING = 32_768, 0.3, 1.0
ROUNDS = 2
TEXT_SCHEMA = "chunk long, doc_ids binary, held binary, ends binary, codes binary"
CHUNK_SCHEMA = f"{TEXT_SCHEMA}, vocabulary binary"
#: A word of a chunk: hash, class and group, training count in the chunk and in the corpus, and whether this entry stands for the word in corpus totals.
WORD = np.dtype([("hash", "<u4"), ("kind", "<i4"), ("own", "<i4"), ("first", "?"), ("count", "<i8")])
#: What the corpus says of an entry.
FOUND = np.dtype([("first", "?"), ("count", "<i8")])


class Shape(NamedTuple):
    """Kinds of words are ``endings`` times ``groups``; weights number two to the power of ``bits``."""

    endings: int
    groups: int
    bits: int


class CorpusCounts(NamedTuple):
    """Training tokens and distinct ones overall; per class its tokens and the words seen once.  The last class is the end of a text."""

    tokens: int
    distinct: int
    texts: int
    by_class: np.ndarray
    once: np.ndarray


def packed(values: np.ndarray) -> bytes:
    """Compressed by byte position, which suits small numbers in wide types; their count comes first."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: np.dtype | str) -> np.ndarray:
    """The values that ``packed`` was given."""
    size, kind = int.from_bytes(data[:8], "little"), np.dtype(kind)
    planes = np.frombuffer(pa.decompress(data[8:], size * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, size).T).reshape(-1).view(kind)


def stored(frame: DataFrame) -> DataFrame:
    """Write once to the shared checkpoint folder as Parquet, so later passes read only the columns they need."""
    path = f"{checkpoint_dir(frame.sparkSession).rstrip('/')}/chunks-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def word_keys(vocabulary: pa.Array) -> np.ndarray:
    """64-bit keys of words; the upper ``CLASS_BITS`` are a hash of the last two characters."""
    endings = pc.utf8_slice_codeunits(vocabulary, -2).dictionary_encode()
    upper = pd.util.hash_array(np.array(endings.dictionary.to_pylist(), object))[endings.indices.to_numpy()] if len(vocabulary) else np.zeros(0, np.uint64)
    lower = pd.util.hash_array(np.array(vocabulary.to_pylist(), object), categorize=False)
    shift = np.uint64(64 - CLASS_BITS)
    return upper >> shift << shift | lower >> np.uint64(CLASS_BITS)


def to_chunks(documents: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Word codes of the whole texts, several thousand documents to a row, with the key and training count of each word."""
    schema = f"{TEXT_SCHEMA}, words int, keys binary, own binary"

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in bounded(frame["text"], FRAME_CHARS):
                rows = frame.loc[texts.index]
                vocabulary, codes, ends = lower_words(texts)
                held = rows["held_out"].to_numpy(bool)
                learned = np.repeat(~held, np.diff(ends, prepend=0))
                own = np.bincount(codes[learned], minlength=len(vocabulary))
                yield pd.DataFrame([[uuid.uuid4().int >> 65, rows["doc_id"].to_numpy("<i8").tobytes(), held.tobytes(), ends.astype("<i8").tobytes(),
                                     packed(codes.astype("<i4")), len(vocabulary), word_keys(vocabulary).astype("<u8").tobytes(), packed(own.astype("<i4"))]],
                                   columns=[field.split()[0] for field in schema.split(", ")])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), (fold(F.col("doc_id"), folds) == held_out).alias("held_out"))
    with arrow_batch_bytes(documents.sparkSession, FRAME_CHARS):
        return stored(rows.mapInPandas(encode, schema))


def shape_for(distinct: int) -> Shape:
    """Groups and weights in proportion to the distinct words, in powers of two."""
    groups = max(LEAST_GROUPS, math.ceil(math.log2(max(1, distinct / GROUP_WORDS))) - CLASS_BITS)
    return Shape(1 << CLASS_BITS, 1 << groups, max(LEAST_BITS, math.ceil(math.log2(max(1, distinct / WEIGHT_WORDS)))))


def distinct_words(chunks: DataFrame) -> int:
    """About how many distinct words there are: those whose key falls in one of 64 slices, counted, times 64."""
    def some(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame["keys"]:
                keys = np.frombuffer(data, "<i8")
                yield pd.DataFrame({"word": keys[keys & 63 == 0]})

    return 64 * chunks.select("keys").mapInPandas(some, "word long").agg(F.approx_count_distinct("word")).first()[0]


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that gathers ``keys`` by part, and where each part starts, the end included."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Path from the root to each entry, one bit to a choice, and its length."""
    n = len(counts)
    heap = [(count, i) for i, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parent, side = [0] * (2 * n), [0] * (2 * n)
    for node in range(n, 2 * n - 1):
        low, a = heapq.heappop(heap)
        high, b = heap[0]
        parent[a] = parent[b] = node
        side[b] = 1
        heapq.heapreplace(heap, (low + high, node))
    path, size = [0] * (2 * n), [0] * (2 * n)
    for node in range(2 * n - 3, -1, -1):
        path[node], size[node] = path[parent[node]] << 1 | side[node], size[parent[node]] + 1
    return np.array(path[:n], np.int64), np.array(size[:n], np.int64)


def corpus_words(chunks: DataFrame) -> tuple[DataFrame, int]:
    """What the corpus says of the words of each chunk, as ``FOUND`` entries in the order of ``by_part``, and the number of parts.

    Each part of the keys is counted on its own.  It holds at most one entry per
    chunk and word, however frequent the word is.
    """
    parts = max(1, (chunks.agg(F.sum("words")).first()[0] or 0) // PART_WORDS)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for chunk, data, own in zip(frame["chunk"], frame["keys"], frame["own"], strict=True):
                keys, counts = np.frombuffer(data, "<u8"), unpacked(own, "<i4")
                order, edges = by_part(keys, parts)
                filled = np.flatnonzero(np.diff(edges))
                pieces = [order[edges[i]:edges[i + 1]] for i in filled]
                yield pd.DataFrame({"part": filled, "chunk": chunk, "keys": [keys[piece].tobytes() for piece in pieces], "own": [packed(counts[piece]) for piece in pieces]})

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(data, "<u8") for data in frame["keys"]]
        own = np.concatenate([unpacked(data, "<i4") for data in frame["own"]])
        _, first, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        found = np.zeros(len(own), FOUND)
        found["count"] = np.bincount(same, own, len(first)).astype(np.int64)[same]
        found["first"][first] = True
        edges = np.cumsum([len(some) for some in keys])
        return pd.DataFrame({"chunk": frame["chunk"], "part": frame["part"], "found": [packed(some) for some in np.split(found, edges[:-1])]})

    counted = (chunks.select("chunk", "keys", "own").mapInPandas(cut, "part long, chunk long, keys binary, own binary")
               .groupBy("part").applyInPandas(count, "chunk long, part long, found binary"))
    return counted, parts


def with_vocabulary(chunks: DataFrame, shape: Shape) -> DataFrame:
    """Chunks with a ``WORD`` for each of their words."""
    counted, parts = corpus_words(chunks)
    shift = np.uint64(64 - CLASS_BITS - shape.groups.bit_length() + 1)

    def join(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        keys = np.frombuffer(row["keys"], "<u8")
        vocabulary = np.zeros(len(keys), WORD)
        vocabulary["hash"], vocabulary["kind"], vocabulary["own"] = keys & np.uint64(0xFFFFFFFF), keys >> shift, unpacked(row["own"], "<i4")
        if len(found):
            entries = np.concatenate([unpacked(data, FOUND) for data in found.sort_values("part")["found"]])
            order = by_part(keys, parts)[0]
            for name in FOUND.names:
                vocabulary[name][order] = entries[name]
        return chunk.drop(columns=["words", "keys", "own"]).assign(vocabulary=[packed(vocabulary)])

    return stored(chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInPandas(join, CHUNK_SCHEMA))


def summarise(chunks: DataFrame, texts: int, shape: Shape) -> CorpusCounts:
    """Totals of the training part."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame["vocabulary"]:
                words = unpacked(data, WORD)
                new = words["first"] & (words["count"] > 0)
                yield (pd.DataFrame({"kind": words["kind"], "n": words["own"].astype(np.int64), "words": new.astype(np.int64), "once": (new & (words["count"] == 1)).astype(np.int64)})
                       .groupby("kind", as_index=False).sum())

    found = (chunks.select("vocabulary").mapInPandas(count, "kind int, n long, words long, once long")
             .groupBy("kind").agg(F.sum("n").alias("n"), F.sum("words").alias("words"), F.sum("once").alias("once")).toPandas())
    by_class, once = np.zeros((2, shape.endings * shape.groups + 1))
    by_class[found["kind"]], once[found["kind"]] = found["n"], found["once"]
    by_class[-1] = texts
    return CorpusCounts(int(by_class.sum()), int(found["words"].sum()) + (texts > 0), texts, by_class, once)


def class_paths(by_class: np.ndarray, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """Path to each class and its length: first to its ending (or the end of a text), then to the group within the ending."""
    share = np.maximum(by_class, 0.5)
    groups = share[:-1].reshape(shape.endings, shape.groups)
    path, size = huffman(np.append(groups.sum(axis=1), share[-1]))
    inner = [huffman(row) for row in groups]
    paths = [p << s | q for p, (q, s) in zip(path, inner, strict=False)]
    return np.append(np.concatenate(paths), path[-1]), np.append(np.concatenate([n + s for n, (_, s) in zip(size, inner, strict=False)]), size[-1])


class Choices(NamedTuple):
    """The choices that lead to word ``i`` of a chunk are ``nodes[starts[i]:starts[i] + sizes[i]]``; ``sides`` is 1 or -1."""

    starts: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray


def choices(kinds: np.ndarray, classes: tuple[np.ndarray, np.ndarray]) -> Choices:
    """Choices of the class of each word, then of its group within the class."""
    path, size = classes
    whole = np.repeat(np.arange(len(size)), size)
    starts = np.cumsum(size) - size
    depth = np.arange(len(whole)) - starts[whole]
    left = size[whole] - depth
    nodes = ((path[whole] >> left | 1 << depth).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    return Choices(starts[kinds], size[kinds], nodes, (1 - 2 * (path[whole] >> (left - 1) & 1)).astype(np.float32))


class Contexts(NamedTuple):
    """Tokens of a chunk, each text followed by its end: place in the vocabulary, hashed features of the words before, text."""

    words: np.ndarray
    features: np.ndarray
    text: np.ndarray


def contexts(row: Row | pd.Series, vocabulary: np.ndarray, shape: Shape) -> Contexts:
    """Unpack a chunk; the end of a text comes after the last word of ``vocabulary``."""
    codes, ends = unpacked(row["codes"], "<i4"), np.frombuffer(row["ends"], "<i8")
    sizes = np.diff(ends, prepend=0) + 1
    text = np.repeat(np.arange(len(ends), dtype=np.int32), sizes)
    last = np.cumsum(sizes) - 1
    words = np.full(len(text), len(vocabulary), np.int32)
    is_word = np.ones(len(text), bool)
    is_word[last] = False
    words[is_word] = codes
    since = (np.arange(len(text)) - np.repeat(last - sizes + 1, sizes)).astype(np.int32)
    hashes, endings = np.append(vocabulary["hash"], 0).astype(np.int64)[words], np.append(vocabulary["kind"] // shape.groups, 0)[words]

    def back(values: np.ndarray, steps: int) -> np.ndarray:
        moved = np.full(len(values), -1, values.dtype)
        moved[steps:] = values[:-steps] if steps < len(values) else values[:0]
        moved[since < steps] = -1
        return moved

    kinds = (lambda: back(hashes, 1), lambda: back(hashes, 2),
             lambda: (back(endings, 1).astype(np.int64) + 1) * (shape.endings + 1) + back(endings, 3) + 1)
    features = np.empty((FEATURES, len(text)), np.uint32)
    for i, feature in enumerate(kinds):
        features[i] = (feature().astype(np.uint64) * np.uint64(FEATURES) + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return Contexts(words, features, text)


def chances(weights: np.ndarray, features: np.ndarray, words: np.ndarray, tree: Choices) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every choice of every token: the token, the side taken, its chance and the weights' places by feature."""
    sizes = tree.sizes[words]
    token = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    at = np.arange(len(token)) + np.repeat(tree.starts[words] - np.cumsum(sizes) + sizes, sizes)
    node, side = tree.nodes[at], tree.sides[at]
    shift = np.uint32(33 - len(weights).bit_length())
    places = [((feature[token] ^ node) * np.uint32(0x9E3779B1) >> shift).astype(np.int64) for feature in features]
    logit = weights[places[0]]
    for place in places[1:]:
        logit += weights[place]
    return token, side, 1 / (1 + np.exp(-np.clip(side * logit, -30, 30))), places


def train_chunk(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, words: np.ndarray, tree: Choices) -> None:
    """One pass of minibatch gradient steps; ``squares`` has each weight's summed squared slopes, which set its step size."""
    for start in range(0, len(words), MINIBATCH):
        some = slice(start, start + MINIBATCH)
        _, side, chance, places = chances(weights, features[:, some], words[some], tree)
        slope = (chance - 1) * side
        total = np.bincount(np.concatenate(places), np.tile(slope, len(places)), len(weights)).astype(np.float32)
        squares += total * total
        total *= RATE
        total /= np.sqrt(squares + DAMPING)
        weights -= total


def tree_of(vocabulary: np.ndarray, classes: tuple[np.ndarray, np.ndarray]) -> Choices:
    """Choices of the words of a chunk and, last, of the end of a text."""
    return choices(np.append(vocabulary["kind"], len(classes[0]) - 1), classes)


def train(chunks: DataFrame, classes: tuple[np.ndarray, np.ndarray], shape: Shape) -> np.ndarray:
    """Weights after ``ROUNDS`` rounds; each chunk takes part in one, so they pass once over all training text.

    There are as many tasks as cores.  Each starts from the weights of the round before
    and learns from its chunks in turn.  Changes are averaged by how much each task
    learned about a weight, in a tree of partial sums, so neither an executor nor the
    Spark driver gathers more than a few weight tables.
    """
    weights = np.zeros(1 << shape.bits, np.float32)
    for turn in range(ROUNDS):
        shared = chunks.sparkSession.sparkContext.broadcast((weights, classes))

        def changes(rows: Iterator[Row], shared=shared, turn=turn) -> Iterator[np.ndarray]:
            start, classes = shared.value
            weights, squares = start.copy(), np.zeros_like(start)
            for row in rows:
                if zlib.crc32(row["doc_ids"][:8]) % ROUNDS != turn:
                    continue
                vocabulary = unpacked(row["vocabulary"], WORD)
                context = contexts(row, vocabulary, shape)
                learned = ~np.frombuffer(row["held"], bool)[context.text]
                train_chunk(weights, squares, context.features[:, learned], context.words[learned], tree_of(vocabulary, classes))
            if squares.any():
                yield np.stack([(weights - start) * squares, squares])

        rows = chunks.select("doc_ids", "held", "ends", "codes", "vocabulary").rdd
        rows = rows.coalesce(chunks.sparkSession.sparkContext.defaultParallelism)
        depth = max(2, math.ceil(math.log(max(2, rows.getNumPartitions()), 16)))
        table = rows.mapPartitions(changes).treeAggregate(np.zeros((2, 1), np.float32), np.add, np.add, depth)
        weights = (weights + table[0] / np.maximum(table[1], 1e-9)).astype(np.float32)
        shared.unpersist()
    return weights


def score_chunk(row: pd.Series, counts: CorpusCounts, weights: np.ndarray, classes: tuple[np.ndarray, np.ndarray], shape: Shape) -> pd.DataFrame:
    """Scores of the texts of a chunk."""
    vocabulary = unpacked(row["vocabulary"], WORD)
    context, tree = contexts(row, vocabulary, shape), tree_of(vocabulary, classes)
    by_word = np.append(vocabulary["count"], counts.texts)
    # Within a class, words seen once tell how much to leave for unseen ones.
    unseen = np.where(counts.by_class > 0, (counts.once + 1) / (counts.by_class + 2), 1)
    unseen[-1] = 0
    unseen = unseen[np.append(vocabulary["kind"], len(unseen) - 1)]
    # Seen words share the rest of their group by their counts.
    share = by_word / np.maximum(counts.by_class[np.append(vocabulary["kind"], len(counts.by_class) - 1)], 1)
    known = np.log10(np.where(by_word > 0, (1 - unseen) * share, np.maximum(unseen, 1e-30)))
    base = np.log10((by_word + 1) / (counts.tokens + counts.distinct + 1))
    score = known[context.words]
    for start in range(0, len(score), MINIBATCH):
        some = slice(start, start + MINIBATCH)
        token, _, chance, _ = chances(weights, context.features[:, some], context.words[some], tree)
        score[some] += np.bincount(token, np.log10(chance), len(score[some]))
    texts = len(np.frombuffer(row["ends"], "<i8"))
    return pd.DataFrame({
        "doc_id": np.frombuffer(row["doc_ids"], "<i8"), "held_out": np.frombuffer(row["held"], bool),
        "n_tokens": np.bincount(context.text, minlength=texts), "n_known": np.bincount(context.text[by_word[context.words] > 0], minlength=texts),
        "train_tokens": counts.tokens, "base_score": np.bincount(context.text, base[context.words], texts), "score": np.bincount(context.text, score, texts)})


def score_documents(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """log10 probability of every whole text under the model (``score``) and under smoothed word counts (``base_score``).

    Both learn from all documents outside the ``held_out`` fold.  Unseen words count as one
    word per group.  NULL and empty texts consist of their end alone.  Columns
    besides ``doc_id`` and ``text`` are ignored; repeated rows each count.
    """
    texts = documents.where(fold(F.col("doc_id"), folds) != held_out).count()
    chunks = to_chunks(documents, folds, held_out)
    shape = shape_for(distinct_words(chunks))
    chunks = with_vocabulary(chunks, shape)
    counts = summarise(chunks, texts, shape)
    classes = class_paths(counts.by_class, shape)
    model = documents.sparkSession.sparkContext.broadcast((counts, train(chunks, classes, shape), classes, shape))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                yield score_chunk(row, *model.value)

    return chunks.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
