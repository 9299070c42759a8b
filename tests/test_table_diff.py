"""Comparing two loads by bucket checksums gives what comparing all rows does."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopflow.operators.extract import table_diff
from tests.conftest import assert_same_rows


def test_differences_equal_those_of_all_rows(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"]), rng.choice([None, 0.5])) for _ in range(300)]
    other = rng.sample(rows, 280) + [(7, "x", None), (None, None, None)]
    a, b = (spark.createDataFrame(side, "k long, name string, `a.b` double") for side in (rows, other))
    want = a.exceptAll(b).select(F.lit("a_only").alias("side"), "*").union(b.exceptAll(a).select(F.lit("b_only").alias("side"), "*"))
    for buckets in (1, 4096):
        assert_same_rows(table_diff(a, b, buckets).collect(), want.collect())
    assert table_diff(a, a).count() == 0


def test_a_null_that_changes_places_is_a_difference(spark):
    a, b = (spark.createDataFrame([row], "x long, y long") for row in ((None, 5), (5, None)))
    assert sorted(map(tuple, table_diff(a, b).collect()), key=str) == [("a_only", None, 5), ("b_only", 5, None)]


def test_only_buckets_that_differ_are_compared(spark, tmp_path):
    a = spark.range(100_000).select("id", (F.col("id") * 2).alias("v"))
    compared = table_diff(a, a.withColumn("v", F.when(F.col("id") == 5, -1).otherwise(F.col("v"))))
    assert {row.side for row in compared.collect()} == {"a_only", "b_only"}
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
