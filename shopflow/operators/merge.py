"""Upserts: merge new rows into a keyed table by writing a new version.

The merge is one full outer join on the key.  ``action`` says what happened
to each key; the caller writes the result as a new table version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.keys import final_keys


def upsert_changed(target: DataFrame, updates: DataFrame, keys, cols=None) -> DataFrame:
    """Insert new keys; take the update only where some value differs NULL-safely; never delete.

    Returns the merged rows with an ``action`` column: 'insert', 'update' or
    'unchanged'.  There is no recency test: an older update still replaces a
    newer target row, which is why streaming loads use :func:`newest_wins`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = cols or [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_in_u"))
    j = t.join(u, keys, "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_u_{c}"))
    action = (F.when(F.col("_in_t").isNull(), "insert")
              .when(F.col("_in_u").isNull(), "unchanged")
              .when(differs, "update").otherwise("unchanged"))
    take_update = action.isin("insert", "update")
    return j.select(*keys, *[F.when(take_update, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
                             for c in cols], action.alias("action"))


def newest_wins(current: DataFrame, incoming: DataFrame, key: str, ts: str,
                tiebreak: list[Column] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``ts`` of the stored and incoming rows; the stored row wins a tie.

    A NULL time loses to any time.  Used where batches may arrive late or
    twice: a replayed or older version can never overwrite a newer one.
    """
    both = (current.withColumn("_src", F.lit(0)).unionByName(incoming.withColumn("_src", F.lit(1))))
    order = [F.col(ts).desc_nulls_last(), F.col("_src").asc()] + list(tiebreak or [])
    w = Window.partitionBy(key).orderBy(*order)
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_src")


def cascade_keys(changes: DataFrame, children: DataFrame, fk: str) -> DataFrame:
    """Carry parent deletes and key changes to a child table.

    ``changes`` has one row per changed parent: ``old_id`` and ``new_id``, NULL if
    it was deleted.  A new key may itself have been replaced or deleted; every
    child takes the key at the chain's end, and children whose chain ends in a
    deletion go.  Keys that lead into a circle have no end and stop the run with an error.
    """
    ends = final_keys(changes)
    circular = ends.where("circular").agg(F.count("*"), F.min("old_id")).first()
    if circular[0]:
        raise ValueError(f"{circular[0]} changed keys lead into a circle, for example {circular[1]}")
    ends = ends.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    followed = children.join(ends, F.col(fk) == F.col("_old"), "left")
    return followed.where("_old IS NULL OR _new IS NOT NULL").withColumn(fk, F.coalesce("_new", fk)).drop("_old", "_new")
