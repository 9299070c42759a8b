"""Joins of the warehouse: orphan pruning, dimension lookups and the flat mart.

Dimension tables (customers, products) are joined with :func:`dimension_join`,
which broadcasts the dimension only after counting it against a limit.
Beyond the limit it shuffles, and spreads the fact side's hot keys (a key
holding more than ``hot_fraction`` of the fact rows) over ``SALTS`` tasks each:
their fact rows carry one of that many salts, their dimension rows all of them.
There can be at most ``1 / hot_fraction`` hot keys, so few rows are repeated,
and each side is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.text import clean_text, cut, email_matches

# Largest dimension that is broadcast whole.  A text column counts as 64 bytes a row, any other as 16.
BROADCAST_BYTES = 128_000_000
# A fact key holding more than this share of the rows is hot.
HOT_FRACTION = 0.01
# Tasks that share the rows of a hot key.
SALTS = 64


def broadcast_limit(dim: DataFrame) -> int:
    """Rows of ``dim`` that fit ``BROADCAST_BYTES``."""
    return BROADCAST_BYTES // sum(64 if field.dataType == T.StringType() else 16 for field in dim.schema)


def hot_keys(fact: DataFrame, key: str, fraction: float = HOT_FRACTION) -> list:
    """Keys holding more than ``fraction`` of the non-null rows; at most ``1 / fraction`` of them.

    Only the key column is read, and the count is pre-aggregated per key
    before the shuffle, so this costs one narrow pass over the fact table.
    """
    keyed = fact.select(key).where(F.col(key).isNotNull())
    total = keyed.count()
    if total == 0:
        return []
    limit = max(1, int(total * fraction))
    rows = keyed.groupBy(key).count().where(F.col("count") > limit).select(key).collect()
    return [r[0] for r in rows]


def dimension_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                   broadcast_rows: int | None = None, hot_fraction: float = HOT_FRACTION,
                   dim_rows: int | None = None, hot_from: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` to a dimension with at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  The dimension key
    column is dropped from an inner join's output when its name differs.
    ``dim_rows`` is an upper bound on the dimension's rows when one is known
    cheaply (say, the row count of the table it was deduplicated from);
    otherwise the dimension is counted.  ``hot_from`` is a cheaper frame
    holding the same key column (the base table of a joined fact) in which
    hot keys are looked for, so the fact is not computed an extra time.
    """
    cond = fact[fact_key] == dim[dim_key]

    def _finish(df: DataFrame) -> DataFrame:
        return df.drop(dim[dim_key]) if how in ("inner", "left") and fact_key != dim_key else df

    limit = broadcast_limit(dim) if broadcast_rows is None else broadcast_rows
    if (dim.count() if dim_rows is None else dim_rows) <= limit:
        return _finish(fact.join(F.broadcast(dim), cond, how))
    hot = hot_keys(hot_from if hot_from is not None else fact, fact_key, hot_fraction)
    if not hot:
        return _finish(fact.join(dim, cond, how))
    salt = F.when(F.col(fact_key).isin(hot), F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    fact = fact.withColumn("_salt", salt)
    dim = dim.withColumn("_dim_salt", F.explode(salts))
    spread = fact.join(dim, (fact[fact_key] == dim[dim_key]) & (fact["_salt"] == dim["_dim_salt"]), how)
    return _finish(spread).drop("_salt", "_dim_salt")


def flag_missing_parent(child: DataFrame, fk: str, parent: DataFrame, pk: str, status: str, reason: str,
                        **kw) -> DataFrame:
    """Sets ``status`` to ``reason`` on child rows whose key has no parent, leaving others as they were.

    One left join against the distinct parent keys (a dimension join), so
    kept and rejected rows come out of the same pass.
    """
    keys = parent.select(F.col(pk).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    joined = dimension_join(child, keys, fk, "_pk", "left", **kw)
    if "_pk" in joined.columns:
        joined = joined.drop("_pk")
    flag = F.when(F.col(status).isNull() & F.col("_hit").isNull(), F.lit(reason)).otherwise(F.col(status))
    return joined.withColumn(status, flag).drop("_hit")


def prune_orphan_orders(orders: DataFrame, customers: DataFrame, **kw) -> tuple[DataFrame, DataFrame]:
    """Orders whose customer exists, and the rejected rest."""
    ids = customers.select(F.col("id").alias("_cid"))
    kept = dimension_join(orders, ids, "customer_id", "_cid", "left_semi", **kw)
    rejected = dimension_join(orders, ids, "customer_id", "_cid", "left_anti", **kw)
    return kept, rejected.withColumn("reject_reason", F.lit("customer_missing"))


def prune_orphan_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                       **kw) -> tuple[DataFrame, DataFrame]:
    """Items whose order survived pruning and whose product exists, and the rejected rest."""
    order_ids = orders.select(F.col("id").alias("_oid"))
    product_ids = products.select(F.col("product_id").alias("_pid"))
    with_order = items.join(order_ids, items["order_id"] == order_ids["_oid"], "left_semi")
    kept = dimension_join(with_order, product_ids, "product_id", "_pid", "left_semi", **kw)
    no_order = (items.join(order_ids, items["order_id"] == order_ids["_oid"], "left_anti")
                .withColumn("reject_reason", F.lit("order_missing")))
    no_product = (dimension_join(with_order, product_ids, "product_id", "_pid", "left_anti", **kw)
                  .withColumn("reject_reason", F.lit("product_missing")))
    return kept, no_order.unionByName(no_product)


def sales_flat(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
               customer_rows: int | None = None, product_rows: int | None = None, **kw) -> DataFrame:
    """The flat sales mart: one row per order item with its order, customer and product.

    Items and orders are both large and meet in one shuffle on order_id;
    customers and products are dimensions (see :func:`dimension_join`).  The
    operational inputs carry unique keys, so every item meets at most one
    order, customer and product and the result has one row per item.
    """
    o = orders.select(
        F.col("id").alias("_order_id"), "customer_id", "order_number",
        F.col("created_at").alias("order_created_at"), "order_total", "total_qty_ordered")
    c = customers.select(
        F.col("id").alias("_customer_id"),
        clean_text("first_name").alias("_first"), clean_text("last_name").alias("_last"),
        F.col("gender").alias("customer_gender"), F.col("email").alias("customer_email"))
    p = products.select(F.col("product_id").alias("_product_id"), "product_sku", "product_name")
    i = items.select("item_id", "order_id", "product_id", "qty_ordered", "price", "line_total")

    joined = i.join(o, i["order_id"] == o["_order_id"], "inner").drop("_order_id")
    joined = dimension_join(joined, c, "customer_id", "_customer_id", "inner", dim_rows=customer_rows,
                            hot_from=orders.select("customer_id"), **kw)
    joined = dimension_join(joined, p, "product_id", "_product_id", "inner", dim_rows=product_rows,
                            hot_from=items.select("product_id"), **kw)
    keep = (
        (clean_text("order_number") != "") & (F.col("_first") != "") & (F.col("_last") != "")
        & (clean_text("customer_email") != "") & (clean_text("product_sku") != "")
        & (clean_text("product_name") != "")
        & (F.col("order_total") >= 0) & (F.col("total_qty_ordered") >= 0)
        & (F.col("qty_ordered") >= 0) & (F.col("price") >= 0) & (F.col("line_total") >= 0)
        & (F.col("customer_gender").isNull() | F.col("customer_gender").isin("Female", "Male"))
        & email_matches("customer_email", ignore_case=True)
    )
    return joined.where(keep).select(
        "item_id", "order_id", "order_number", "order_created_at",
        F.col("order_total").cast("double").alias("order_total"), "total_qty_ordered",
        "customer_id", cut(F.concat(F.col("_first"), F.lit(" "), F.col("_last")), 200).alias("customer_name"),
        "customer_gender", "customer_email", "product_id", "product_sku", "product_name",
        F.col("price").cast("double").alias("item_price"),
        F.col("qty_ordered").alias("item_qty_order"),
        F.col("line_total").cast("double").alias("item_unit_total"),
    )


def timestamp_mismatch(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item-order pairs whose creation or modification times differ (a NULL side is not a difference)."""
    o = orders.select(F.col("id").alias("_oid"), F.col("created_at").alias("order_created_at"),
                      F.col("modified_at").alias("order_modified_at"))
    i = items.select("item_id", "order_id", F.col("created_at").alias("item_created_at"),
                     F.col("modified_at").alias("item_modified_at"))
    pairs = i.join(o, i["order_id"] == o["_oid"], "inner")
    differs = ((F.col("item_created_at") != F.col("order_created_at"))
               | (F.col("item_modified_at") != F.col("order_modified_at")))
    return pairs.where(F.coalesce(differs, F.lit(False))).select(
        "item_id", "order_id", "item_created_at", "order_created_at", "item_modified_at", "order_modified_at")
