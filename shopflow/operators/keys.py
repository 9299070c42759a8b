"""Keys that were replaced, deleted or given twice: chains of changes and groups of equal customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


def final_keys(changes: DataFrame) -> DataFrame:
    """Where each changed key ends: ``old_id``, ``new_id`` (NULL if deleted) and ``circular``.

    ``changes`` has one row per ``old_id``; ``new_id`` may have changed again.
    Every pass doubles the number of changes followed (pointer jumping), so a
    chain of a million takes twenty passes.  Passes end when none settles another key; what
    is left leads into a circle and keeps its own key, with ``circular`` true.
    """
    ends = changes.select("old_id", "new_id", F.col("new_id").isNull().alias("ended"))
    left = None
    while True:
        following = ends.select(F.col("old_id").alias("_at"), F.col("new_id").alias("_next"), F.col("ended").alias("_ended"))
        ends = materialize(ends.join(following, (F.col("new_id") == F.col("_at")) & ~F.col("ended"), "left").select(
            "old_id", F.when(F.col("_at").isNull(), F.col("new_id")).otherwise(F.col("_next")).alias("new_id"),
            (F.col("ended") | F.col("_at").isNull() | F.col("_ended")).alias("ended")))
        open_keys = ends.where("NOT ended").count()
        if open_keys in (0, left):
            break
        left = open_keys
    return ends.select("old_id", F.when(F.col("ended"), F.col("new_id")).otherwise(F.col("old_id")).alias("new_id"), (~F.col("ended")).alias("circular"))


def linked_groups(rows: DataFrame, key: str, shared: str) -> DataFrame:
    """``key`` and ``first``, the smallest key of its group; keys that share a value of ``shared`` belong together, and so on along chains.

    Each key is tied to the smallest key it shares a value with, then groups take
    over the smallest key of any member's links until none changes.  Values are never
    gathered: their smallest keys are aggregated before the shuffle and joined back.
    """
    ties = materialize(rows.where(F.col(key).isNotNull() & F.col(shared).isNotNull()).select(F.col(key).alias("key"), F.col(shared).alias("value")).distinct())
    groups = ties.select("key", F.col("key").alias("first")).distinct()
    before = None
    while True:
        by_value = ties.join(groups, "key").groupBy("value").agg(F.min("first").alias("first"))
        lowest = ties.join(by_value, "value").groupBy("key").agg(F.min("first").alias("first"))
        # The group of the group's smallest key may be smaller still: chains shorten by half or more each pass.
        above = lowest.select(F.col("key").alias("_key"), F.col("first").alias("_first"))
        hooks = groups.join(lowest.withColumnRenamed("first", "_low"), "key").groupBy("first").agg(F.min("_low").alias("_hook"))
        lowest = lowest.join(above, F.col("first") == F.col("_key")).join(hooks.withColumnRenamed("first", "_group"), F.col("_first") == F.col("_group"), "left")
        groups = materialize(lowest.select("key", F.least("first", "_first", F.coalesce("_hook", "_first")).alias("first")))
        state = groups.agg(F.sum(F.col("first").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return groups.select(F.col("key").alias(key), "first")
        before = state
