"""Analyses of the stored sales mart, which keeps the history of earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import money_sum
from shopflow.sources.tables import read_table

CUSTOMER_COHORTS_SQL = """
WITH firsts AS (SELECT customer_id, date_trunc('month', MIN(order_created_at)) AS first FROM mart_snapshot GROUP BY 1),
sizes AS (SELECT first, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT strftime(f.first, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.first, m.order_created_at) AS INTEGER) AS months_since,
  COUNT(DISTINCT customer_id) AS customers, s.cohort_size, COUNT(DISTINCT customer_id) / s.cohort_size AS retention,
  CAST(SUM(CAST(item_unit_total AS DECIMAL(18, 2))) AS DOUBLE) AS total_sales
FROM mart_snapshot m JOIN firsts f USING (customer_id) JOIN sizes s USING (first) GROUP BY f.first, 2, s.cohort_size"""

PRODUCT_PAIRS_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_id FROM mart_snapshot),
n AS (SELECT product_id, COUNT(*) AS orders FROM basket GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_both
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b, orders_both / a.orders AS confidence_ab,
  orders_both / b.orders AS confidence_ba,
  CAST(orders_both AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM mart_snapshot) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, retention and sales per cohort of first-order month and months since.

    A customer's rows are first reduced to one per month, so the shuffles that
    follow carry customer-months, however many items a customer bought.
    """
    mart = read_table(spark, data_dir, "mart_snapshot")
    months = mart.groupBy("customer_id", F.trunc("order_created_at", "month").alias("month")).agg(money_sum("item_unit_total").alias("sales"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("first"))
    sizes = first.groupBy("first").agg(F.count("*").alias("cohort_size"))
    since = 12 * (F.year("month") - F.year("first")) + F.month("month") - F.month("first")
    cohorts = months.join(first, "customer_id").groupBy("first", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"), money_sum("sales").alias("total_sales"))
    return cohorts.join(sizes, "first").select(
        F.date_format("first", "yyyy-MM").alias("cohort_month"), "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "total_sales")


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Products bought together in at least ``min_orders`` orders, with confidence both ways and lift.

    Pairs are formed inside a basket only; the counts per pair are aggregated
    before their shuffle, so a very popular product adds no large group.
    """
    basket = read_table(spark, data_dir, "mart_snapshot").select("order_id", "product_id").distinct()
    orders = basket.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = basket.select(F.count_distinct("order_id").alias("n"))
    left, right = basket.withColumnRenamed("product_id", "product_a"), basket.withColumnRenamed("product_id", "product_b")
    pairs = (left.join(right, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("orders_both")).where(F.col("orders_both") >= min_orders))
    pairs = (pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
             .join(F.broadcast(total), F.lit(True)))
    both, a, b = (F.col(c).cast("double") for c in ("orders_both", "orders_a", "orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", (both / a).alias("confidence_ab"),
                        (both / b).alias("confidence_ba"), (both * F.col("n") / (a * b)).alias("lift"))
