"""Exact quantiles with linear interpolation, computed without a single-task buffer.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not survive a column of billions of values.  Here the
values are first counted per distinct value (partial aggregation, so a value
repeated a billion times is one row), then split into value ranges by
approximate quantile boundaries, so the distinct values spread evenly over
tasks whatever the skew of the data.  Within each range a running sum gives
every distinct value its block of ranks; a small table of bucket totals turns
those into global ranks.  The rows holding the ranks a quantile needs are
then picked by a join against a tiny, broadcast table of target ranks.

When the distinct values are few (counted after they are materialised),
Spark's exact ``percentile`` with the counts as frequencies runs over them
in one aggregate instead, since its buffer then has a proven bound.

The interpolation is the one of numpy's and pandas' ``linear`` method: the
value at sorted position ``(n - 1) p``, interpolated between neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import materialize

# Value ranges per group; each becomes one window partition.
DEFAULT_BUCKETS = 64
# Up to this many distinct (group, value) pairs, one exact aggregate is used.
SMALL_DISTINCT = 200_000


def exact_quantiles(df: DataFrame, value: str, probs, by=(), buckets: int = DEFAULT_BUCKETS,
                    small_distinct: int = SMALL_DISTINCT) -> DataFrame:
    """One row per (group, p): the group keys, ``p`` and the quantile ``q`` (double).

    NULL values are ignored; a group without values has no rows.  ``by`` is
    meant for a bounded number of series (a few measures), since each group
    carries its own small array of range boundaries.
    """
    by = [by] if isinstance(by, str) else list(by)
    keys = by or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    vals = materialize(base.where(F.col(value).isNotNull())
                       .groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_c")))
    if vals.count() <= small_distinct:
        # Few distinct values (counted on the materialised table): one exact
        # aggregate over (value, count) rows holds at most that many entries.
        q = vals.groupBy(*keys).agg(F.percentile("_v", [float(p) for p in probs], F.col("_c")).alias("_q"))
        out = q.select(*keys, F.posexplode("_q").alias("_i", "q"))
        lookup = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
        return out.select(*by, lookup.alias("p"), "q")
    fracs = [i / buckets for i in range(1, buckets)]
    bounds = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", fracs, 10000).alias("_bounds"), F.sum("_c").alias("_n"))
    bucketed = (vals.join(F.broadcast(bounds.select(*keys, "_bounds")), keys)
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
                .drop("_bounds"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.withColumn("_cum", F.sum("_c").over(within))
    offsets = (bucketed.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_bt"))
               .withColumn("_off", F.coalesce(F.sum("_bt").over(
                   Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    ranked = (ranked.join(F.broadcast(offsets.select(*keys, "_bucket", "_off")), keys + ["_bucket"])
              .select(*keys, "_v", (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_first"),
                      (F.col("_off") + F.col("_cum") - 1).alias("_last")))

    targets = (bounds.select(*keys, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
               .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
               .withColumn("_g", F.col("_pos") - F.col("_lo")))
    hit_lo = (F.col("_first") <= F.col("_lo")) & (F.col("_lo") <= F.col("_last"))
    hit_hi = (F.col("_first") <= F.col("_hi")) & (F.col("_hi") <= F.col("_last"))
    t, r = targets.alias("t"), ranked.alias("r")
    cond = [F.col(f"t.{k}") == F.col(f"r.{k}") for k in keys]
    picked = (r.join(F.broadcast(t), cond)
              .where(hit_lo | hit_hi)
              .groupBy(*[F.col(f"t.{k}").alias(k) for k in keys], "p", "_g")
              .agg(F.max(F.when(hit_lo, F.col("_v"))).alias("_a"), F.max(F.when(hit_hi, F.col("_v"))).alias("_b")))
    diff = F.col("_b") - F.col("_a")
    q = F.when(F.col("_g") >= 0.5, F.col("_b") - diff * (1 - F.col("_g"))).otherwise(F.col("_a") + diff * F.col("_g"))
    return picked.select(*by, "p", q.alias("q"))


def quantile_edges(df: DataFrame, value: str, probs, by=()) -> DataFrame:
    """Quantiles gathered into one sorted array ``edges`` per group (p ascending)."""
    by = [by] if isinstance(by, str) else list(by)
    q = exact_quantiles(df, value, probs, by)
    keys = by or []
    agg = F.transform(F.array_sort(F.collect_list(F.struct("p", "q"))), lambda s: s["q"]).alias("edges")
    return q.groupBy(*keys).agg(agg)
