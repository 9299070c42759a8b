"""One job per operator over the tables of a data folder: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (byte_bpe, language, maxent_lm, packing, periodic_runs, quality, repetition, simhash, toxicity, url_rules, vector_search,
                          web_archives, whitening)
from shopflow.session import checkpoint_dir
from shopflow.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents, each piece with a checksum of its token ids."""
    packed = packing.pack_power_of_two(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_rules(read_table(spark, data_dir, "documents"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return maxent_lm.score_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl verdict of every page's address."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and selection of every document."""
    return quality.grade_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    coded = byte_bpe.encode_decode(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder, equal ones once, and say of each page what the archives hold of it."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    web_archives.write_archives(read_table(spark, data_dir, "pages"), folder)

    def page_of(record_id: str) -> Column:
        return F.expr(f"try_cast(substring_index({record_id}, ':', -1) AS LONG)")

    return web_archives.read_archives(spark, folder).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"), "problem")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the one with most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(documents)
    # Runs come by start, then period, so the first of equals stays.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
