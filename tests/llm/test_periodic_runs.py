"""Periodic runs against a comparison of all periods at all places."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd

from shopflow.llm.jobs import run_digests
from shopflow.llm.periodic_runs import periodic_runs, text_runs


def runs_by_force(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                runs.append((i, len(run), q))
            i = max(i + 1, j)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_words(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in repeated]


def test_runs_of_few_different_words_match_a_comparison_of_all_places():
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 2, 3, 6])]) for _ in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3) if len(words) > 10 else 0):
            period, start, length = rng.randint(1, len(words) // 4), rng.randrange(len(words)), rng.randint(1, len(words))
            for i in range(start + period, min(len(words), start + length)):
                words[i] = words[i - period]
        texts.append(words)
    # Runs whose period holds highly periodic stretches itself, and texts with very many squares.
    texts += [(["a"] * rng.randint(5, 40) + ["b"] + ["a", "b"] * rng.randint(0, 9)) * 6 for _ in range(20)]
    a, b = "a", "ab"
    for _ in range(10):
        a, b = b, b + a
    texts.append(list(b))
    found = text_runs(pd.Series([" ".join(words) for words in texts]))
    for words, row in zip(texts, found.itertuples(), strict=True):
        want = runs_by_force(words)
        assert [tuple(run.values()) for run in row.runs] == want
        assert row.collapsed == " ".join(kept_words(words, want))


def test_odd_texts_have_defined_runs(odd_documents, odd_texts, no_documents):
    rows = periodic_runs(odd_documents).collect()
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        words = (odd_texts[row.doc_id] or "").encode().split()
        assert row.n_words == len(words)
        if len(words) < 1000:
            runs = runs_by_force(words)
            assert [tuple(run) for run in row.runs] == runs
            assert row.collapsed.encode() == b" ".join(kept_words(words, runs))
    assert periodic_runs(no_documents).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    text = "x " + "a b " * 5 + "c " * 9 + "d e f " * 4
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 11, 9, 1, 9000)
    assert row[0].runs_sha256 == hashlib.sha256(b"1,10,2\n11,9,1\n20,12,3\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"x a b c d e f").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert row[1] == (2, 0, None, None, None, None, empty, empty)


def test_a_long_period_is_found_in_a_long_text():
    words = np.random.default_rng(0).integers(0, 50, 3_000).astype(str).tolist()
    found = text_runs(pd.Series([" ".join(words[:1000] + words[1000:1700] * 5 + words[1700:])])).runs[0]
    assert [(run["start"], run["length"], run["period"]) for run in found] == runs_by_force(words[:1000] + words[1000:1700] * 5 + words[1700:])
