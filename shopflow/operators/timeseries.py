"""Daily and weekly series with gap filling and trailing means.

Every operator takes optional series keys ``by``.  Rows are aggregated to one
per (series, period) before any window runs, so windows see at most one row
per day or week of each series, never raw item rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.money import money_sum


def fill_days(daily: DataFrame, value: str, by=(), day: str = "day") -> DataFrame:
    """Daily values with every missing day of a series filled with 0.

    Each observed day expands to itself and the empty days up to the next
    observed day (a ``lead`` over the series), so no calendar is joined
    back and the rows stay partitioned by series for the windows after it.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(day)
    upto = F.coalesce(F.date_sub(F.lead(day).over(w), 1), F.col(day))
    spread = (daily.withColumn("_upto", upto)
              .select(*by, day, value, F.explode(F.sequence(F.col(day), F.col("_upto"))).alias("_d")))
    return spread.select(*by, F.col("_d").alias(day),
                         F.when(F.col("_d") == F.col(day), F.col(value)).otherwise(F.lit(0.0)).alias(value))


def trailing_mean(df: DataFrame, value: str, n: int, out: str, by=(), order: str = "day") -> DataFrame:
    """Mean of ``value`` over the row and up to ``n - 1`` rows before it in its series."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


def daily_sales(mart: DataFrame, by=()) -> DataFrame:
    """Sales for every calendar day from first to last order day; empty days are 0."""
    by = list(by)
    daily = mart.groupBy(*by, F.to_date("order_created_at").alias("day")).agg(
        money_sum("item_unit_total").alias("daily_sales"))
    return fill_days(daily, "daily_sales", by)


def daily_sales_rolling(daily: DataFrame, n: int = 7, by=()) -> DataFrame:
    return trailing_mean(daily, "daily_sales", n, "roll_7d", by)


def weekly_sales_rolling(weekly: DataFrame, n: int = 4, by=()) -> DataFrame:
    """Trailing mean over the last ``n`` observed weeks; missing weeks are skipped, not zero."""
    return trailing_mean(weekly.select(*by, "order_week_start", "total_sales"), "total_sales", n, "roll_4w",
                         by, order="order_week_start")


def order_size_rolling(sizes: DataFrame) -> DataFrame:
    """Daily mean order size, empty days 0, with trailing 7- and 30-day means."""
    daily = sizes.groupBy(F.col("order_date").alias("day")).agg(F.avg("order_size").alias("avg_order_size"))
    filled = fill_days(daily, "avg_order_size")
    return trailing_mean(trailing_mean(filled, "avg_order_size", 7, "roll_7d"), "avg_order_size", 30, "roll_30d")


def product_daily_rolling(mart: DataFrame) -> DataFrame:
    """Per product, daily sales over its own first-to-last sale days with a trailing seven-day mean."""
    daily = daily_sales(mart, by=["product_id"])
    return trailing_mean(daily, "daily_sales", 7, "roll_7d", by=["product_id"]).select(
        "product_id", "day", "daily_sales", "roll_7d")
