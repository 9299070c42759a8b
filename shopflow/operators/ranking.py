"""Top-k rankings with a total order on ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, ordering: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``ordering`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps
    only its own best ``n`` rows, so at most ``n`` rows per task move.
    """
    best = df.orderBy(*ordering).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
