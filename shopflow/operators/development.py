"""How figures of past months develop as late items and edits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.dedup import latest_item


def sales_development(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Items and sales per month of order creation as known at the end of that month and of each later one.

    ``versions`` are valid item versions, ``orders`` the stored orders.  An item
    counts with its latest version so far.  Each version therefore adds its amount
    in the month it appears and takes it back in the month the next one does; running
    sums over these few changes per month give every state, and no item is
    compared with more than its own versions.
    """
    months = orders.select(F.col("id").alias("_order"), F.trunc("created_at", "month").alias("month"))
    seen = versions.withColumn("known", F.trunc("modified_at", "month"))
    latest = latest_item(seen, ["item_id", "known"]).withColumn("replaced", F.lead("known").over(Window.partitionBy("item_id").orderBy("known")))
    added = F.struct(F.col("known").alias("at"), F.lit(1).alias("items"), F.col("line_total").cast("decimal(22,2)").alias("sales"))
    removed = F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("items"), (-F.col("line_total")).cast("decimal(22,2)").alias("sales"))
    changes = latest.join(months, F.col("order_id") == F.col("_order")).select("month", F.explode(F.array(added, removed)).alias("c")).where("c.at IS NOT NULL")
    changes = changes.groupBy("month", F.greatest("month", "c.at").alias("at")).agg(F.sum("c.items").alias("items"), F.sum("c.sales").alias("sales"))
    # A month appears even if all its versions were replaced before it ended.
    rows = versions.join(months, F.col("order_id") == F.col("_order")).select("month").distinct()
    last = versions.agg(F.trunc(F.max("modified_at"), "month").alias("last"))
    grid = rows.join(F.broadcast(last)).select("month", F.explode(F.expr("sequence(month, greatest(month, last), INTERVAL 1 MONTH)")).alias("at"))
    so_far = Window.partitionBy("month").orderBy("at")
    known = grid.join(changes, ["month", "at"], "left").select(
        "month", "at", (F.row_number().over(so_far) - 1).alias("months_later"), F.sum(F.coalesce("items", F.lit(0))).over(so_far).cast("long").alias("total_items"),
        F.sum(F.coalesce("sales", F.lit(0).cast("decimal(22,2)"))).over(so_far).cast("decimal(22,2)").alias("total_sales"))
    change = (F.col("total_sales") - F.lag("total_sales").over(so_far)).cast("decimal(22,2)")
    return known.select(F.date_format("month", "yyyy-MM").alias("order_month"), "months_later", "total_items", "total_sales", change.alias("change"))
