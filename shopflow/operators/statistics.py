"""Distribution summaries, correlation and least squares over the mart.

Whole-table statistics are single ``agg`` passes (partial aggregates per
task, one merged row).  The chart-style summaries (histogram, box plot,
density) work on the hundred largest values, which ``orderBy().limit()``
selects with at most a hundred rows leaving each task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.stats import t_pvalue
from shopflow.operators.features import attach_row
from shopflow.operators.quantiles import exact_quantiles


def clamp_unit(r):
    """Clip a correlation to [-1, 1] against rounding; NULL stays NULL (greatest/least skip NULLs)."""
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def largest(df: DataFrame, col: str, n: int = 100) -> DataFrame:
    """Values of the ``n`` rows with the largest ``col`` (ties do not change the values)."""
    return df.where(F.col(col).isNotNull()).orderBy(F.col(col).desc()).limit(n).select(F.col(col).alias("v"))


def histogram(spark: SparkSession, df: DataFrame, col: str = "item_unit_total", bins: int = 50,
              top: int = 100) -> DataFrame:
    """Equal-width bin counts of the ``top`` largest values; the last bin also holds the maximum."""
    vals = largest(df, col, top)
    rng = vals.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = attach_row(vals, rng).select(
        F.least(F.floor((F.col("v") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("count"))
    grid = attach_row(spark.range(bins).select(F.col("id").cast("int").alias("bin")), rng)
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("_lo") + F.col("bin") * width).alias("bin_start"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def box_stats(df: DataFrame, col: str = "item_price", top: int = 100) -> DataFrame:
    """Quartiles, mean, 1.5 IQR whiskers and outlier count of the ``top`` largest values."""
    vals = largest(df, col, top)
    quart = exact_quantiles(vals, "v", [0.25, 0.5, 0.75]).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))
    tagged = attach_row(vals, quart).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    summary = tagged.groupBy("q1", "median", "q3", "iqr").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"))
    outliers = attach_row(vals, summary.select("lower_whisker", "upper_whisker")).agg(
        F.count_if((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))).alias("outliers"))
    return attach_row(summary, outliers).select(
        "n", "mean", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def density(spark: SparkSession, df: DataFrame, col: str = "item_unit_total", points: int = 200,
            top: int = 100) -> DataFrame:
    """Gaussian kernel density of the ``top`` largest values on an even grid.

    Bandwidth ``s * n^(-1/5)`` with ``s`` the sample deviation.  The (at most
    ``top``) values travel as one array; each grid point folds over it.
    """
    vals = largest(df, col, top)
    st = vals.agg(F.count("v").alias("_n"), F.stddev_samp("v").alias("_s"), F.min("v").alias("_min"),
                  F.max("v").alias("_max"), F.collect_list("v").alias("_vals"))
    st = st.where(F.col("_s") > 0).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    grid = attach_row(spark.range(points).select(F.col("id").cast("int").alias("point")), st)
    lo = F.col("_min") - 3 * F.col("_h")
    hi = F.col("_max") + 3 * F.col("_h")
    x = lo + (hi - lo) * F.col("point") / (points - 1)
    grid = grid.withColumn("x", x)
    norm = 1.0 / math.sqrt(2 * math.pi)
    kernel_sum = F.aggregate("_vals", F.lit(0.0),
                             lambda acc, v: acc + F.exp(-F.pow((F.col("x") - v) / F.col("_h"), 2) / 2))
    return grid.select("point", "x", (kernel_sum * norm / (F.col("_h") * F.col("_n"))).alias("density")).orderBy(
        "point")


def corr_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over rows where both are present; NULL if constant."""
    cols = list(cols)
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            r = F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                             F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))
            aggs.append(clamp_unit(r).alias(f"{x}|{y}"))
    one = df.agg(*aggs)
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (x, y) if i <= j else (y, x)
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"`{a}|{b}`").alias("r")))
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def _fit_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(
        F.regr_count(Y, X).alias("n"), F.regr_sxx(Y, X).alias("sxx"), F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"), F.regr_avgx(Y, X).alias("xbar"), F.regr_avgy(Y, X).alias("ybar"))


def pearson_test(df: DataFrame, x: str = "item_price", y: str = "item_unit_total") -> DataFrame:
    """n, Pearson r and the two-sided p-value of its t statistic with n - 2 degrees of freedom."""
    s = _fit_sums(df, x, y)
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    s = s.withColumn("r", clamp_unit(r))
    # The p-value function sees every row, also those the conditions below decide, so t must never fail.
    t = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("r") * F.col("r")))
    p = (F.when(F.col("r").isNull() | (F.col("n") < 3), F.lit(None).cast("double"))
         .when(F.abs(F.col("r")) >= 1, F.lit(0.0))
         .otherwise(t_pvalue(t, (F.col("n") - 2).cast("double"))))
    return s.select(F.col("n").cast("bigint").alias("n"), "r", p.alias("p_value"))


def ols_fit(df: DataFrame, x: str = "item_price", y: str = "item_unit_total") -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` with intercept: two rows, 'const' and ``x``.

    What the rows can't determine is NULL: everything on a constant ``x`` or
    without rows, the errors and tests on fewer than three rows.
    """
    s = _fit_sums(df, x, y)
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    s = s.withColumn("slope", slope).withColumn("const", F.col("ybar") - F.col("slope") * F.col("xbar"))
    sse = F.when(F.col("slope").isNotNull(), F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)))
    s = s.withColumn("s2", F.when(F.col("n") > 2, F.try_divide(sse, F.col("n") - 2)))
    s = (s.withColumn("se_slope", F.sqrt(F.try_divide("s2", "sxx")))
         .withColumn("se_const", F.sqrt(F.col("s2") * (F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.col("xbar") ** 2, F.col("sxx")))))
         .withColumn("r_squared", F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")))
         .withColumn("t_slope", F.try_divide(F.col("slope"), F.col("se_slope")))
         .withColumn("f_statistic", F.col("t_slope") * F.col("t_slope")))
    rows = F.explode(F.array(
        F.struct(F.lit("const").alias("term"), F.col("const").alias("coef"), F.col("se_const").alias("std_err")),
        F.struct(F.lit(x).alias("term"), F.col("slope").alias("coef"), F.col("se_slope").alias("std_err"))))
    out = s.select(rows.alias("t"), "r_squared", "f_statistic", "n").select("t.*", "r_squared", "f_statistic", "n")
    tv = F.try_divide(F.col("coef"), F.col("std_err"))
    dof = (F.col("n") - 2).cast("double")
    p = F.when(tv.isNull() | (F.col("n") < 3), F.lit(None).cast("double")).otherwise(t_pvalue(tv, dof))
    return out.select("term", "coef", "std_err", tv.alias("t_value"), p.alias("p_value"), "r_squared",
                      "f_statistic", F.col("n").cast("bigint").alias("n"))


def ols_predict(spark: SparkSession, df: DataFrame, fit: DataFrame, x: str = "item_price",
                points: int = 100) -> DataFrame:
    """Fitted values on ``points`` evenly spaced values of ``x`` from its lowest to its highest."""
    coef = fit.agg(F.max(F.when(F.col("term") == "const", F.col("coef"))).alias("_c"),
                   F.max(F.when(F.col("term") == x, F.col("coef"))).alias("_m"))
    rng = df.agg(F.min(F.col(x).cast("double")).alias("_lo"), F.max(F.col(x).cast("double")).alias("_hi"))
    grid = attach_row(attach_row(spark.range(points).select(F.col("id").cast("int").alias("point")), rng), coef)
    xv = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / (points - 1)
    return grid.select("point", xv.alias(x), (F.col("_c") + F.col("_m") * xv).alias("predicted")).orderBy("point")


def describe_numeric(mart: DataFrame, measures, nonzero: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per (subset, measure) over item rows."""
    def stacked(df, subset):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(subset).alias("subset"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
            for m in measures])).alias("s")).select("s.*")

    rows = stacked(mart, "all").unionByName(stacked(nonzero, "nonzero"))
    moments = rows.groupBy("subset", "measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(rows, "v", [0.25, 0.5, 0.75], by=["subset", "measure"]).groupBy("subset", "measure").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in
          [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    return (moments.join(q, ["subset", "measure"], "left")
            .select("subset", "measure", F.col("n").cast("bigint").alias("n"), "mean", "std", "min",
                    "q25", "q50", "q75", "max"))
