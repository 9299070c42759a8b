"""Reconciliation of source items with the mart: what became of each item, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import dedup, validate
from shopflow.operators.joins import dimension_join


def _known(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct non-null keys of ``rows`` as ``name``, with a mark ``name + '_found'``."""
    return (rows.where(F.col(key).isNotNull()).select(F.col(key).alias(name)).distinct()
            .withColumn(f"{name}_found", F.lit(True)))


def _order_outcomes(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each source order id with the first rule that stops it, or NULL."""
    passes = validate.first_failure(validate.order_rules()).isNull()
    ids = orders.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(passes).alias("valid"))
    stored = dedup.ods_order(validate.valid_orders(orders).valid).select("id", "customer_id")
    source_ids = _known(customers, "id", "source_customer")
    stored_ids = _known(validate.valid_customers(customers).valid, "id", "stored_customer")
    # The source rows bound the distinct customers.
    bound = {"dim_rows": customers.count(), "hot_from": orders.select("customer_id")}
    stored = dimension_join(stored, source_ids, "customer_id", "source_customer", "left", **bound)
    stored = dimension_join(stored, stored_ids, "customer_id", "stored_customer", "left", **bound)
    outcome = (F.when(~F.col("valid"), "invalid_order").when(F.col("customer_id").isNull(), "order_replaced")
               .when(F.col("source_customer_found").isNull(), "unknown_customer")
               .when(F.col("stored_customer_found").isNull(), "invalid_customer"))
    return ids.join(stored, "id", "left").select(F.col("id").alias("order_id"), F.lit(True).alias("order_found"),
                                                 outcome.alias("order_outcome"))


def mart_reconciliation(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per source item: ``in_mart`` or the first rule that stopped it, with the amount at stake.

    Orders are judged once each before the items meet them, and both joins
    use keys that are unique on the other side, so no row is multiplied.
    """
    stored = dedup.ods_item(validate.valid_items(items).valid).select("item_id", "order_id", "product_id", "line_total")
    candidates = validate.valid_products(items).valid
    products = _known(candidates, "product_id", "valid_product").join(
        dedup.ods_product(candidates).select(F.col("product_id").alias("valid_product"), F.lit(True).alias("product_stored")),
        "valid_product", "left")
    rows = items.where(F.col("item_id").isNotNull()).select("item_id").distinct().join(stored, "item_id", "left")
    rows = rows.join(_order_outcomes(customers, orders), "order_id", "left")
    rows = dimension_join(rows, products, "product_id", "valid_product", "left",
                          dim_rows=items.agg(F.approx_count_distinct("product_id", 0.01)).first()[0],
                          hot_from=items.select("product_id"))
    outcome = (F.when(F.col("line_total").isNull(), "invalid_item").when(F.col("order_found").isNull(), "unknown_order")
               .when(F.col("order_outcome").isNotNull(), F.col("order_outcome"))
               .when(F.col("valid_product_found").isNull(), "invalid_product")
               .when(F.col("product_stored").isNull(), "product_replaced").otherwise("in_mart"))
    return rows.select("item_id", "order_id", outcome.alias("outcome"), F.col("line_total").alias("amount"))
