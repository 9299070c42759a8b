"""Quantile bins, calendars, correlation and statistics on small invented inputs."""

from __future__ import annotations

import math
from datetime import date, datetime as dt

import numpy as np
import pytest

from shopflow.functions.stats import betainc, t_two_sided
from shopflow.operators import analytics, features, quantiles, statistics, timeseries


def _pandas_qcut_bins(values):
    import pandas as pd
    edges = np.unique(np.quantile(np.asarray(values, float), [0, .2, .4, .6, .8, 1.0]))
    if len(edges) < 2:
        return [0] * len(values)
    return list(pd.cut(pd.Series(values, dtype=float), edges, labels=False, include_lowest=True).astype(int))


@pytest.mark.parametrize("values", [
    [1, 1, 1, 1, 1, 2, 3, 4, 5, 100],
    [5, 5, 5, 5, 5, 5],
    [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11],
    [0, 0, 0, 0, 10, 10, 10, 20, 30, 30, 30, 30],
])
def test_quantile_bins_match_pandas_qcut(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "customer_id long, monetary double")
    got = [r["bin"] for r in features.quantile_bins(df, "monetary").orderBy("customer_id").collect()]
    assert got == _pandas_qcut_bins(values)


def test_exact_quantiles_match_numpy_on_skewed_values(spark):
    rng = np.random.default_rng(3)
    # A third of the rows share one value, the rest spread out.
    vals = np.concatenate([np.full(3000, 7.0), rng.normal(50, 20, 6000).round(2)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["p"]: r["q"] for r in quantiles.exact_quantiles(df, "v", probs, buckets=8, small_distinct=0).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9)


def test_weeks_split_sunday_from_monday(spark):
    mart = spark.createDataFrame([(1, dt(2024, 1, 7, 23, 0), 10.0, 1), (2, dt(2024, 1, 8, 0, 30), 5.0, 2)],
                                 "order_id long, order_created_at timestamp_ntz, item_unit_total double, "
                                 "item_qty_order int")
    rows = analytics.sales_weekly(mart).orderBy("order_week_start").collect()
    assert [r["order_week"] for r in rows] == ["2024-01-01/2024-01-07", "2024-01-08/2024-01-14"]


def test_daily_sales_fills_gaps_and_rolling_counts_short_windows(spark):
    mart = spark.createDataFrame([(dt(2024, 1, 1), 10.0), (dt(2024, 1, 4), 20.0)],
                                 "order_created_at timestamp_ntz, item_unit_total double")
    daily = timeseries.daily_sales(mart)
    rows = timeseries.daily_sales_rolling(daily).orderBy("day").collect()
    assert [(r["day"], r["daily_sales"]) for r in rows] == [
        (date(2024, 1, 1), 10.0), (date(2024, 1, 2), 0.0), (date(2024, 1, 3), 0.0), (date(2024, 1, 4), 20.0)]
    assert rows[-1]["roll_7d"] == pytest.approx(7.5)


def test_corr_is_null_for_constant_column_and_fit_recovers_line(spark):
    df = spark.createDataFrame([(float(x), 3.0 * x + 2.0, 1.0) for x in range(10)], "x double, y double, c double")
    corr = {(r["x"], r["y"]): r["r"] for r in statistics.corr_matrix(df, ["x", "y", "c"]).collect()}
    assert corr[("x", "y")] == pytest.approx(1.0)
    assert corr[("x", "c")] is None and corr[("c", "c")] is None
    fit = {r["term"]: r for r in statistics.ols_fit(df, "x", "y").collect()}
    assert fit["x"]["coef"] == pytest.approx(3.0) and fit["const"]["coef"] == pytest.approx(2.0)
    assert fit["x"]["r_squared"] == pytest.approx(1.0)


def test_t_distribution_tail_matches_known_values():
    # Two-sided p of Student's t: t = 2.228 at 10 df is the 5% point; t = 1.96 at large df about 5%.
    assert t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided(1.959963985, 1e7) == pytest.approx(0.05, abs=1e-5)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)


def test_pearson_p_value_matches_t_statistic(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=40)
    y = 0.3 * x + rng.normal(size=40)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "item_price double, item_unit_total double")
    row = statistics.pearson_test(df).collect()[0]
    r = float(np.corrcoef(x, y)[0, 1])
    t = r * math.sqrt(38 / (1 - r * r))
    assert row["r"] == pytest.approx(r)
    assert row["p_value"] == pytest.approx(t_two_sided(t, 38), rel=1e-9)


def test_empty_mart_gives_empty_results_with_schema(spark):
    from shopflow.schemas import MART
    empty = spark.createDataFrame([], MART)
    assert analytics.sales_monthly(empty).count() == 0
    assert analytics.distinct_counts(empty).collect()[0]["n_orders"] == 0
    assert timeseries.daily_sales(empty).count() == 0
    assert features.customer_rfm(empty).count() == 0


def test_exact_quantiles_paths_agree(spark):
    rng = np.random.default_rng(9)
    vals = np.concatenate([np.full(500, 3.0), rng.integers(0, 400, 3000).astype(float)])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "v double, g int")
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    small = {(r["g"], r["p"]): r["q"] for r in quantiles.exact_quantiles(df, "v", probs, by="g").collect()}
    big = {(r["g"], r["p"]): r["q"] for r in
           quantiles.exact_quantiles(df, "v", probs, by="g", buckets=5, small_distinct=0).collect()}
    assert small.keys() == big.keys()
    for k in small:
        assert small[k] == pytest.approx(big[k], rel=1e-12)
        g, p = k
        assert small[k] == pytest.approx(float(np.quantile(vals[np.arange(len(vals)) % 3 == g], p)))


def test_segment_boundaries_and_label_codes(spark):
    df = spark.createDataFrame([(s,) for s in [100, 101, 200, 201, 400, 401, 500, 501, 555]], "score int")
    got = [r[0] for r in df.select(features.segment_of(df["score"])).collect()]
    assert got == ["At Risk", "Needs Attention", "Needs Attention", "Potential Loyalist", "Potential Loyalist",
                   "Loyal Customers", "Loyal Customers", "Champions", "Champions"]
    g = spark.createDataFrame([("Male",), (None,), ("Female",), ("Male",)], "customer_gender string")
    small = sorted(((r[0], r[1]) for r in features.label_encode(g, "customer_gender", "code").collect()), key=str)
    large = sorted(((r[0], r[1]) for r in features.label_encode(g, "customer_gender", "code", small_labels=0)
                    .collect()), key=str)
    assert small == large == sorted([("Male", 1), (None, 2), ("Female", 0), ("Male", 1)], key=str)
