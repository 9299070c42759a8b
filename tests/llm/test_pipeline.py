"""Stages of the corpus pipeline on made-up documents with odd ids."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence


def stored(spark, rows, path):
    spark.createDataFrame([(*row, *[None] * 6) for row in rows], SCHEMA).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_near_duplicates_with_missing_and_shared_ids(spark, tmp_path):
    rng = random.Random(5)
    texts = [sentence(rng, 80, "the an on er is re th") for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (8, texts[4]), (9, texts[0]), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, stored(spark, rows, tmp_path / "docs"), "")
    assert kept.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    found = [(row.doc_id, row.text) for row in kept.collect()]
    assert sorted(text or "" for _, text in found) == sorted([*texts, ""])
    assert {(7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[1])} <= set(found)


def test_mixed_and_empty_texts_are_dropped(spark, labelled, tmp_path):
    rng = random.Random(6)
    documents, _ = labelled
    # As many words of one learned language as of the other.
    mixed = " ".join(" ".join([sentence(rng, 7, "the an on er is re th"), sentence(rng, 7, "ñu ço lé da bü wi zo"), "12 34"]) for _ in range(20))
    rows = documents.unionByName(stored(spark, [(9001, mixed), (9002, None), (9003, "123 ...")], tmp_path / "odd"))
    rows.write.parquet(str(tmp_path / "docs"))
    kept = {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()}
    assert set(range(600)) <= kept and not kept & {9001, 9002, 9003}
