"""Stored-mart analyses against SQL, degenerate statistics, CSV quoting, bucket files and forecasts near the edge."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shopflow.operators import features, forecast, statistics
from shopflow.plans import analysis_jobs, mart_history_jobs
from shopflow.plans.store import mart_from_sources
from shopflow.schemas import MART
from shopflow.sources.csv_records import parse_customer_records, read_customer_csv
from shopflow.sources.sinks import TableStore, write_csv
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job", ["customer_cohorts", "product_pairs"])
def test_stored_mart_analyses(spark, sf001, duck, job):
    duck.execute(f"CREATE OR REPLACE VIEW mart_snapshot AS SELECT * FROM read_parquet('{sf001}/mart_snapshot.parquet')")
    found = getattr(mart_history_jobs, job)(spark, sf001)
    want = duck.execute(f"SELECT {', '.join(found.columns)} FROM ({getattr(mart_history_jobs, job.upper() + '_SQL')})").fetchall()
    assert want and not assert_same_rows([tuple(r) for r in found.collect()], want, found.columns)


def test_product_scores_follow_the_customers_rule(spark, sf0001):
    """Renaming products to customers and scoring those gives the same scores."""
    mart = mart_from_sources(spark, sf0001)
    as_customers = mart.drop("customer_id", "customer_name").withColumnsRenamed({"product_id": "customer_id", "product_name": "customer_name"})
    columns = ["frequency", "monetary", "recency_days", "R_score", "F_score", "M_score", "RFM_score"]
    assert_same_rows(analysis_jobs.product_rfm(spark, sf0001).select("product_id", *columns).collect(),
                     features.customer_rfm(as_customers).select("customer_id", *columns).collect())


@pytest.mark.parametrize("rows, r, p", [
    ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], 1.0, 0.0), ([(1.0, 2.0), (2.0, 1.0)], -1.0, None), ([(1.0, 2.0)] * 3, None, None), ([], None, None)])
def test_correlation_and_line_of_degenerate_rows(spark, rows, r, p):
    table = spark.createDataFrame(rows, "x double, y double")
    row = statistics.pearson_test(table, "x", "y").first()
    assert (row.n, row.r, row.p_value) == (len(rows), r, p)
    fit = {row.term: row for row in statistics.ols_fit(table, "x", "y").collect()}
    assert (fit["x"].coef is None) == (r is None) and fit["x"].n == len(rows)
    assert len(rows) > 2 or fit["x"].std_err is None and fit["x"].p_value is None


def test_csv_takes_long_quoted_fields_and_returns_quotes(spark, tmp_path):
    long = 'a "quoted" word, ' * 6_000
    line = '7,Ann,Lee,F,a@b.co,"' + long.replace('"', '""') + '",x\r'
    parsed = parse_customer_records(spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string"))
    assert parsed.rows.first().billing_address == long and parsed.quarantine.count() == 0
    rows = parsed.rows.drop("file_name", "line_no")
    write_csv(rows, f"{tmp_path}/out")
    assert read_customer_csv(spark, f"{tmp_path}/out").rows.drop("file_name").collect() == rows.collect()


def test_each_bucket_is_one_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), prefix="bucket_files_")
    store.write(spark.range(5_000, numPartitions=6), "ids", bucket_by="id", buckets=16)
    assert len(glob.glob(os.path.join(tmp_path, "bucket_files_ids", "v=*", "part-*.parquet"))) == 16


def test_forecast_fit_reaches_likelihood_maxima_near_the_edge():
    """No point of a fine grid, up to 0.9999, fits better than the one found."""
    rng = np.random.default_rng(4)
    edge = np.tanh(np.linspace(-4.9, 4.9, 120))
    phi, theta = (g.ravel()[None, :] for g in np.meshgrid(edge, edge))
    for walk in (np.cumsum(rng.normal(size=60)), np.diff(rng.normal(size=61)), np.arange(40) + rng.normal(size=40), rng.normal(size=30)):
        y = ((walk - walk.mean()) / walk.std())[None, :]
        mask = np.ones_like(y, bool)
        found_phi, found_theta, _, _ = forecast.fit_many(y, mask)
        found = forecast.profile_nll(found_phi[:, None], found_theta[:, None], y, mask)[0].min()
        assert found <= forecast.profile_nll(phi, theta, y, mask)[0].min() + 1e-6


def test_stored_tables_outlive_the_session(spark, tmp_path):
    """Dropping every catalog entry leaves what a new session over the same folder finds."""
    store = TableStore(spark, str(tmp_path), prefix="outlive_")
    store.write(spark.range(3), "ids")
    store.write(spark.range(5), "ids")
    rows = spark.createDataFrame([(1, None), (2, "orphan")], "id long, status string")
    store.write_split(rows, "status", "kept", "rejected")
    store.write(spark.range(9), "staged", publish=False)
    for table in spark.catalog.listTables():
        if table.name.startswith("outlive_"):
            spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {table.name}")
    later = TableStore(spark, str(tmp_path), prefix="outlive_")
    assert later.exists("ids") and later.read("ids").count() == 5
    assert [row.id for row in later.read("kept").collect()] == [1]
    assert [(row.id, row.status) for row in later.read("rejected").collect()] == [(2, "orphan")]
    assert not later.exists("staged") and not later.exists("unknown")
def counted_rows(spark, rows, schema):
    """The rows as a frame, and how many of them were computed so far."""
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    return spark.createDataFrame(rows, schema).mapInPandas(count, schema), seen


def test_forecast_computes_its_series_once(spark):
    rows = [(key, date(2023, 1, 2) + timedelta(weeks=week), float(week % (key + 2))) for key in range(3) for week in range(12)]
    series, seen = counted_rows(spark, rows, "product_id long, week_start date, sales double")
    assert forecast.arima_forecast(series, by=["product_id"], steps=2).count() == 6
    assert seen.value == len(rows)


def test_feature_export_computes_the_mart_once(spark, tmp_path, monkeypatch):
    rows = [(item, 1, "A-1", datetime(2023, 1, 2, 3), 9.0, 2, 1, "Ann Lee", gender, "ann@b.example", 1, "S-1", "Cup", 3.0, 1, float(item))
            for item, gender in enumerate(["Male", "Female", None, "Male"])]
    mart, seen = counted_rows(spark, rows, MART)
    monkeypatch.setattr(analysis_jobs, "mart", lambda spark, data_dir: mart)
    found = analysis_jobs.mart_feature_export(spark, "", f"{tmp_path}/out").orderBy("item_id").collect()
    assert [(row.high_value_item, row.gender_encoded) for row in found] == [(False, 1), (False, 0), (False, 2), (True, 1)]
    assert seen.value == len(rows)
