"""Aggregations over the flat sales mart.

"Sales" is the sum of ``item_unit_total``, "orders" the distinct count of
``order_id`` and "quantity" the sum of ``item_qty_order``.  All work on item
rows; every aggregation is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import money_sum
from shopflow.functions.dates import DAY_NAMES, day_index, day_name, week_start


def _sales_aggs():
    return [
        money_sum("item_unit_total").alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("item_qty_order").cast("bigint").alias("total_qty"),
    ]


def sales_monthly(mart: DataFrame) -> DataFrame:
    """Sales, orders and quantity per calendar month of order creation; months without rows are absent."""
    month = F.trunc(F.to_date("order_created_at"), "month")
    return (mart.groupBy(month.alias("order_month_ts")).agg(*_sales_aggs())
            .select(F.date_format("order_month_ts", "yyyy-MM").alias("order_month"),
                    "total_sales", "total_orders", "total_qty", "order_month_ts"))


def sales_weekly(mart: DataFrame) -> DataFrame:
    """Sales, orders and quantity per Monday-to-Sunday week; weeks without rows are absent."""
    return (mart.groupBy(week_start("order_created_at").alias("order_week_start")).agg(*_sales_aggs())
            .select(F.concat(F.date_format("order_week_start", "yyyy-MM-dd"), F.lit("/"),
                             F.date_format(F.date_add("order_week_start", 6), "yyyy-MM-dd")).alias("order_week"),
                    "total_sales", "total_orders", "total_qty", "order_week_start"))


def sales_by_weekday(mart: DataFrame) -> DataFrame:
    """Sales, orders and quantity per day of the week of order creation."""
    return (mart.groupBy(day_index("order_created_at").alias("day_index")).agg(*_sales_aggs())
            .select(day_name(F.col("day_index")).alias("order_day_of_week"), "day_index",
                    "total_sales", "total_orders", "total_qty"))


def product_sales(mart: DataFrame) -> DataFrame:
    """Quantity sold and revenue per (product_id, product_name)."""
    return mart.groupBy("product_id", "product_name").agg(
        F.sum("item_qty_order").cast("bigint").alias("total_qty_sold"),
        money_sum("item_unit_total").alias("total_revenue"))


def distinct_counts(mart: DataFrame) -> DataFrame:
    """Distinct non-null orders, customers and products."""
    return mart.agg(F.count_distinct("order_id").alias("n_orders"),
                    F.count_distinct("customer_id").alias("n_customers"),
                    F.count_distinct("product_id").alias("n_products"))


def gender_distribution(mart: DataFrame) -> DataFrame:
    """Item rows per non-null gender and its share of rows with a gender.

    The per-gender counts are a handful of rows, so the share is taken over
    their own total instead of a second pass over the mart.
    """
    counts = (mart.where(F.col("customer_gender").isNotNull())
              .groupBy(F.col("customer_gender").alias("gender")).agg(F.count("*").alias("item_rows")))
    from pyspark.sql import Window
    total = F.sum("item_rows").over(Window.partitionBy())
    return counts.select("gender", "item_rows", (F.col("item_rows") / total).alias("share"))


def order_total_by_gender(mart: DataFrame) -> DataFrame:
    """Mean order total over item rows, and distinct orders, per non-null gender."""
    return (mart.where(F.col("customer_gender").isNotNull()).groupBy("customer_gender")
            .agg(F.avg("order_total").alias("avg_order_total"),
                 F.count_distinct("order_id").alias("count_orders")))


def order_sizes(mart: DataFrame) -> DataFrame:
    """One row per order: date, units, gender and day name (the last two are constant per order)."""
    return mart.groupBy("order_id").agg(
        F.to_date(F.min("order_created_at")).alias("order_date"),
        F.sum("item_qty_order").cast("bigint").alias("order_size"),
        F.min("customer_gender").alias("customer_gender"),
        F.min(F.date_format("order_created_at", "EEEE")).alias("order_day_of_week"))


def order_size_by_gender(sizes: DataFrame) -> DataFrame:
    """Mean order size per non-null gender."""
    return (sizes.where(F.col("customer_gender").isNotNull()).groupBy("customer_gender")
            .agg(F.avg("order_size").alias("avg_order_size")))


def order_size_by_weekday(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """Mean order size for all seven days, Monday first; a day without orders is NULL."""
    days = spark.createDataFrame([(n, i) for i, n in enumerate(DAY_NAMES)],
                                 "order_day_of_week string, day_index int")
    means = sizes.groupBy("order_day_of_week").agg(F.avg("order_size").alias("avg_order_size"))
    return (days.join(F.broadcast(means), "order_day_of_week", "left")
            .select("order_day_of_week", "day_index", "avg_order_size"))


def top_email_domains(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent e-mail domains, counting item rows; ties to the smaller domain."""
    from shopflow.functions.text import email_domain
    from shopflow.operators.ranking import top_n
    counts = (mart.groupBy(email_domain("customer_email").alias("email_domain"))
              .agg(F.count("*").alias("item_rows")))
    return top_n(counts, [F.col("item_rows").desc(), F.col("email_domain").asc_nulls_last()], n).select(
        "rank", "email_domain", "item_rows")
