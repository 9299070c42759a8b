"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, held_out boolean, ids string"


def sentence(rng: random.Random, words: int, syllables: str) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    plain = sentence(rng, 60, "the an on er is re")
    return [None, "", " \t\n", "word", "...", plain, plain, plain + " last", "a b a b a b a b a b a b",
            "Größe ça İx ΟΔΟΣ <|endoftext|> it's 12\u00a034 👩‍👧", "x" * 5000, sentence(rng, 20_000, "ba be bi bo bu da de"), "\x00 \x1c \x85 \ufeff"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Nulls, empty, very long, repeated and unusual texts, with further columns whose names the operators use themselves."""
    rows = [(i, text, None, None, None, 0.5, True, "own") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labelled(spark):
    """Two made-up languages; a tenth of the texts carry a made-up insult, a tenth are lists of symbols."""
    rng = random.Random(3)
    documents, labels = [], []
    for i in range(600):
        lang = "xa" if i % 2 else "xb"
        text = sentence(rng, rng.randint(30, 80), "the an on er is re th" if lang == "xa" else "ñu ço lé da bü wi zo")
        toxic, poor = i % 10 == 3, i % 10 == 7
        if toxic:
            text = text.replace(" ", " grumblehead ", 2)
        if poor:
            text = text.replace(" ", " ### ")
        documents.append((i, text, lang, None, None, None, None, None))
        labels.append((i, int(not poor), int(toxic)))
    return spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
