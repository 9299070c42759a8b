"""Daily summaries that answer any range of days without the rows: mergeable sketches of values and of customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the sketches: quantiles within about half a percent of the rows, customers within about 0.8% (exact up to 16,384).
QUANTILE_K, CUSTOMER_BITS = 400, 14
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def daily_values(mart: DataFrame, measures: list[str]) -> DataFrame:
    """One quantile sketch per day and measure."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("m")
    return (mart.select(F.to_date("order_created_at").alias("day"), values).where("day IS NOT NULL AND m.v IS NOT NULL")
            .groupBy("day", "m.measure").agg(F.kll_sketch_agg_double("m.v", F.lit(QUANTILE_K)).alias("sketch")))


def quantiles(days: DataFrame, *by: str) -> DataFrame:
    """Row count and quantiles of the days' sketches merged per ``by``."""
    merged = days.groupBy(*by).agg(F.kll_merge_agg_double("sketch", F.lit(QUANTILE_K)).alias("sketch"))
    return merged.select(*by, F.kll_sketch_get_n_double("sketch").alias("row_count"),
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items()])


def period_quantiles(days: DataFrame) -> DataFrame:
    """Quantiles per month, quarter and year from :func:`daily_values`."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "quarter", "year")]))
    return quantiles(days.select("measure", "sketch", periods.alias("p")).select("p.*", "measure", "sketch"), "period", "period_start", "measure")


def daily_customers(mart: DataFrame) -> DataFrame:
    """One sketch of the active customers per day."""
    return (mart.select(F.to_date("order_created_at").alias("day"), "customer_id").where("day IS NOT NULL AND customer_id IS NOT NULL")
            .groupBy("day").agg(F.theta_sketch_agg("customer_id", F.lit(CUSTOMER_BITS)).alias("sketch")))


def customers_between(days: DataFrame, first: date, last: date) -> int:
    """Distinct customers active from ``first`` to ``last``, both included, from :func:`daily_customers`."""
    union = days.where(F.col("day").between(first, last)).agg(F.theta_union_agg("sketch", F.lit(CUSTOMER_BITS)).alias("s"))
    return union.select(F.coalesce(F.theta_sketch_estimate("s"), F.lit(0))).first()[0]


def active_customers(days: DataFrame) -> DataFrame:
    """Active customers of every day from the first to the last, of its trailing 7 and 30 days, and those of the 30 who came back.

    A day's sketch is sent to the windows that hold the day, at most 68 in all, and
    merged before the shuffle, so the work follows the number of days only.
    """
    windows = {"active_1": (0, 0), "active_7": (0, 6), "active_30": (0, 29), "before": (30, 59)}
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    uses = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(later).alias("later"))
                               for name, (first, last) in windows.items() for later in range(first, last + 1)])).alias("use")
    sent = days.select("day", "sketch", uses).select(F.date_add("day", F.col("use.later")).alias("day"), "use.name", "sketch")
    merged = (sent.groupBy("day", "name").agg(F.theta_union_agg("sketch", F.lit(CUSTOMER_BITS)).alias("sketch"))
              .groupBy("day").agg(*[F.max(F.when(F.col("name") == name, F.col("sketch"))).alias(name) for name in windows]))

    def count(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    return calendar.join(merged, "day", "left").select(
        "day", *[count(F.col(name)).alias(name) for name in ("active_1", "active_7", "active_30")],
        count(F.theta_intersection("active_30", "before")).alias("returning_30"))
