"""How likely each customer is to order again: a logistic regression on their order history.

The model learns from the customers known a whole number of years earlier and
whether they ordered in the days after.  The same season is thus behind both the
outcomes it learns and those it predicts, which matters where a quarter sells half as
much again as the one before.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 364  # whole weeks, so that weekdays stay in place
HISTORY = ["all_orders", "year_orders", "recent_orders", "season_orders", "last_order", "first_order"]


def customer_orders(mart: DataFrame) -> DataFrame:
    """One row per order: ``customer_id``, ``order_id`` and the order's creation time ``at``."""
    return mart.groupBy("customer_id", "order_id").agg(F.min("order_created_at").alias("at"))


def _between(start: datetime, end: datetime) -> Column:
    return (F.col("at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("at") < F.lit(end).cast("timestamp_ntz"))


def order_history(orders: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Every customer with an order before ``as_of``: ``orders`` until then, what the model looks at, and
    whether they ``ordered`` in the ``days`` from then on.

    Counts are aggregated before the shuffle, so a customer with very many orders adds no large group.
    """
    end = as_of + timedelta(days=days)
    before = F.col("at") < F.lit(as_of).cast("timestamp_ntz")
    season = as_of - timedelta(days=YEAR)
    seen = orders.groupBy("customer_id").agg(
        F.count_if(before).alias("orders"),
        F.count_if(before & _between(as_of - timedelta(days=YEAR), as_of)).alias("year"),
        F.count_if(before & _between(as_of - timedelta(days=days), as_of)).alias("recent"),
        F.count_if(before & _between(season, season + timedelta(days=days))).alias("season"),
        F.max(F.when(before, F.col("at"))).alias("last"), F.min(F.when(before, F.col("at"))).alias("first"),
        F.coalesce(F.bool_or(_between(as_of, end)), F.lit(False)).alias("ordered"))
    age = {name: F.log1p(F.datediff(F.lit(as_of.date()), F.to_date(name)).cast("double")) for name in ("last", "first")}
    return seen.where("orders > 0").select(
        "customer_id", "orders", "ordered", F.log1p("orders").alias("all_orders"), F.log1p("year").alias("year_orders"),
        F.log1p("recent").alias("recent_orders"), F.log1p("season").alias("season_orders"),
        age["last"].alias("last_order"), age["first"].alias("first_order"))


def train_repurchase(orders: DataFrame, as_of: datetime, days: int) -> PipelineModel | None:
    """Learn from ``orders`` before ``as_of`` only; None if no customer's following ``days`` are known yet.

    A shop younger than a year learns from the latest ``days`` instead of last year's.
    """
    known = orders.where(F.col("at") < F.lit(as_of).cast("timestamp_ntz"))
    for back in (YEAR * -(-days // YEAR), days):
        past = order_history(known, as_of - timedelta(days=back), days).withColumn("label", F.col("ordered").cast("double"))
        if past.take(1):
            regression = LogisticRegression(featuresCol="history", regParam=0.01)
            return Pipeline(stages=[VectorAssembler(inputCols=HISTORY, outputCol="history"), regression]).fit(past)
    return None


def score_repurchase(model: PipelineModel | None, history: DataFrame) -> DataFrame:
    """``customer_id``, ``orders``, ``probability`` and ``ordered``; without a model every probability is 0.5."""
    if model is None:
        scored = history.withColumn("chance", F.lit(0.5))
    else:
        scored = model.transform(history).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("customer_id", "orders", F.col("chance").alias("probability"), "ordered")


def score_quality(scores: DataFrame) -> DataFrame:
    """One row: customers ``expected`` to order and those who did, and how often the probability, or the plain
    number of orders, ranks a customer who ordered above one who did not (NULL if all or none ordered).
    """
    totals = scores.agg(F.count("*").alias("customers"), F.sum("probability").alias("expected"), F.count_if("ordered").alias("ordered"))
    row = totals.first()
    ranked = scores.select(F.col("ordered").cast("double").alias("label"), "probability", F.col("orders").cast("double").alias("orders"))
    mixed = 0 < row.ordered < row.customers
    ranks = [BinaryClassificationEvaluator(rawPredictionCol=by, numBins=0).evaluate(ranked) if mixed else None
             for by in ("probability", "orders")]
    return scores.sparkSession.createDataFrame(
        [(*row, *ranks)], "customers long, expected double, ordered long, ranked_right double, ranked_right_by_orders double")
