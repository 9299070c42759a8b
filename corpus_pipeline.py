"""From raw documents to training sequences: language, quality, near-duplicates, packing.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import language, packing, quality, simhash
from shopflow.llm.jobs import tokenizer_path
from shopflow.session import checkpoint_dir
from shopflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without text or letters, or mixed so that no language suits 55% of their words."""
    model = language.train_language(docs, tokenizer_path("piece_bpe_32k.model"), F.lit(True))
    found = language.language(F.col("text"), model)
    return docs.where(F.when(found["lang_pred"] != "und", found["word_share"]).otherwise(0) >= 0.55)


def keep_sound_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that more likely than not have the lowest quality grade."""
    model = quality.train_quality(docs, quality.ratings_from_labels(read_table(spark, data_dir, "labels")))
    return docs.where(quality.quality_grade(F.col("text"), model)["tail"] >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates.

    Rows are told apart by their place in the stored table, not by ``doc_id``: different
    texts that share an id, or have none, all stay, and of a repeated row one stays.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=3, distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the remaining documents into training sequences of power-of-two length."""
    return packing.pack_power_of_two(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_sound_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages in turn to the ``documents`` of ``data_dir``; returns the packed sequences."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
