"""Deduplication: keep one row per key under a total ordering.

``latest_per_key`` ranks with ``row_number() == 1``.  Spark plans that as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
a hot key (one product on a tenth of all item rows) is cut to one row per
map task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, ordering: list[Column]) -> DataFrame:
    """First row per ``keys`` under ``ordering``; rows with equal keys and ordering values are interchangeable."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Exact duplicates removed; two NULLs count as equal."""
    return (df.select(*cols) if cols else df).distinct()


def ods_customer(valid: DataFrame) -> DataFrame:
    """One customer per id: the smallest cleaned (first_name, last_name, gender, email, addresses), NULL first."""
    order = [F.col(c).asc_nulls_first() for c in
             ["first_name", "last_name", "gender", "email", "billing_address", "shipping_address"]]
    return latest_per_key(valid, "id", order)


def ods_order(valid: DataFrame) -> DataFrame:
    """Latest valid version per id, then latest per cleaned order number (ties to the greater id)."""
    by_id = latest_per_key(valid, "id", [
        F.col("modified_at").desc(), F.col("order_total").desc(), F.col("total_qty_ordered").desc(),
        F.col("created_at").desc(), F.col("customer_id").desc(), F.col("order_number").desc(),
    ])
    return latest_per_key(by_id, "order_number", [F.col("modified_at").desc(), F.col("id").desc()])


def _product_order() -> list[Column]:
    # A NULL modified_at counts as the newest; ties go to the smallest item_id.
    return [F.col("modified_at").desc_nulls_first(), F.col("item_id").asc_nulls_last(),
            F.col("product_sku").asc(), F.col("product_name").asc()]


def ods_product(candidates: DataFrame) -> DataFrame:
    """Latest name per product id, then one product per cleaned SKU."""
    by_id = latest_per_key(candidates, "product_id", _product_order())
    by_sku = latest_per_key(by_id, "product_sku", _product_order())
    return by_sku.select("product_id", "product_sku", "product_name")


ODS_ITEM_COLS = ["item_id", "order_id", "product_id", "qty_ordered", "price", "line_total",
                 "created_at", "modified_at"]


def latest_item(valid: DataFrame, keys) -> DataFrame:
    """Latest valid item version per ``keys``."""
    order = [F.col(c).desc() for c in
             ["modified_at", "qty_ordered", "line_total", "price", "order_id", "product_id", "created_at"]]
    return latest_per_key(valid, keys, order)


def ods_item(valid: DataFrame) -> DataFrame:
    """Latest valid version per item id, without SKU and name."""
    return latest_item(valid, "item_id").select(*ODS_ITEM_COLS)


def latest_per_column(items: DataFrame) -> DataFrame:
    """Per item id, every column from the newest row (NULL time first) and the greatest non-null time."""
    order = [F.col("modified_at").desc_nulls_first()] + [
        F.col(c).desc() for c in ["qty_ordered", "line_total", "price", "order_id", "product_id", "created_at"]]
    keyed = items.where(F.col("item_id").isNotNull())
    w = Window.partitionBy("item_id")
    ranked = (keyed
              .withColumn("_max_modified", F.max("modified_at").over(w))
              .withColumn("_rn", F.row_number().over(w.orderBy(*order))))
    return (ranked.where("_rn = 1")
            .select("item_id", "order_id", "product_id", "qty_ordered", "price", "line_total", "created_at",
                    F.col("_max_modified").alias("modified_at")))


def min_per_column(valid_customers: DataFrame) -> DataFrame:
    """Per id, the minimum of each column, ignoring NULLs; values may come from different rows."""
    cols = ["first_name", "last_name", "gender", "email", "billing_address", "shipping_address"]
    return valid_customers.groupBy("id").agg(*[F.min(c).alias(c) for c in cols])
