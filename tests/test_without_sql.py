"""Queries whose result SQL cannot state: checked by brute force, round trips and known answers."""

from __future__ import annotations

import json
import tempfile
import uuid
from datetime import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import extract, forecast
from shopflow.plans import analysis_jobs as A
from shopflow.plans import warehouse_jobs as W
from shopflow.plans import warehouse_sql as WS
from shopflow.schemas import ITEM, ORDER
from shopflow.sources.csv_records import parse_customer_records
from shopflow.streaming.upsert import incremental_ingest, order_stream_upsert


def test_sample_rows_is_repeatable_distinct_and_drawn_from_the_mart(spark, sf001):
    a = A.sample_rows(spark, sf001).collect()
    b = A.sample_rows(spark, sf001).collect()
    assert len(a) == 1000 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({r["item_id"] for r in a}) == 1000
    mart_ids = {r["item_id"] for r in A.mart(spark, sf001).select("item_id").collect()}
    assert {r["item_id"] for r in a} <= mart_ids
    other = {r["item_id"] for r in A.sample_rows(spark, sf001, seed=7).collect()}
    assert other != {r["item_id"] for r in a}


def test_approximate_rfm_scores_agree_with_exact(spark, sf001):
    exact = {r["customer_id"]: r for r in A.customer_rfm(spark, sf001).collect()}
    approx = {r["customer_id"]: r for r in A.rfm_scores_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    same = sum(exact[k]["RFM_score"] == approx[k]["RFM_score"] for k in exact)
    assert same >= 0.95 * len(exact)
    for k in exact:
        for s in ["R_score", "F_score", "M_score"]:
            assert abs(exact[k][s] - approx[k][s]) <= 1


def test_table_profile_matches_pandas(spark, sf001):
    mart = A.mart(spark, sf001)
    pdf = mart.toPandas()
    prof = {r["column_name"]: r for r in W.table_profile(spark, sf001).collect()}
    assert set(prof) == set(pdf.columns)
    for c in ["item_id", "customer_gender", "product_sku", "item_price"]:
        s = pdf[c]
        assert prof[c]["non_null"] == s.notna().sum() and prof[c]["missing"] == s.isna().sum()
        assert prof[c]["distinct_count"] == s.nunique()
    price = pdf["item_price"].astype(float)
    assert prof["item_price"]["mean"] == pytest.approx(price.mean())
    assert prof["item_price"]["stddev"] == pytest.approx(price.std(ddof=1))
    counts = pdf["customer_gender"].value_counts()
    assert prof["customer_gender"]["top_value"] == counts.index[0]
    assert prof["customer_gender"]["top_count"] == counts.iloc[0]


def _simulate(rng, n, phi, theta, mu, sd=1.0):
    e = rng.normal(0, sd, n + 1)
    y, z = np.zeros(n), 0.0
    for t in range(n):
        z = phi * z + e[t + 1] + theta * e[t]
        y[t] = mu + z
    return y


def _direct_nll(mu, phi, theta, y):
    n = len(y)
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    g = np.array([g0, g1] + [g1 * phi ** (k - 1) for k in range(2, n)])
    gam = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    chol = np.linalg.cholesky(gam)
    w = np.linalg.solve(chol, y - mu)
    return 0.5 * (n * np.log(w @ w / n) + 2 * np.sum(np.log(np.diag(chol))))


def test_arma_fit_reaches_the_likelihood_maximum():
    rng = np.random.default_rng(11)
    y = _simulate(rng, 300, 0.7, -0.3, 20.0)
    mu, phi, theta = forecast.fit_arma11(y)
    assert phi == pytest.approx(0.7, abs=0.15) and theta == pytest.approx(-0.3, abs=0.2)
    best = _direct_nll(mu, phi, theta, y)
    for dm, dp, dt_ in [(0.05, 0, 0), (0, 0.01, 0), (0, 0, 0.01), (0, -0.01, 0), (0, 0, -0.01), (-0.05, 0, 0)]:
        assert best <= _direct_nll(mu + dm, phi + dp, theta + dt_, y) + 1e-9


def test_arma_forecast_tends_to_the_mean_and_product_forecasts_have_eight_steps(spark, sf001):
    rng = np.random.default_rng(2)
    y = _simulate(rng, 200, 0.5, 0.2, 100.0)
    fc = forecast.forecast_arma11(y, 50)
    mu, _, _ = forecast.fit_arma11(y)
    assert fc[-1] == pytest.approx(mu, rel=1e-6)
    weekly = A.arima_forecast(spark, sf001).orderBy("step").collect()
    assert [r["step"] for r in weekly] == list(range(1, 9))
    days = [(b["week_start"] - a["week_start"]).days for a, b in zip(weekly, weekly[1:])]
    assert days == [7] * 7 and weekly[0]["week_start"].weekday() == 0
    per = A.product_weekly_forecast(spark, sf001).groupBy("product_id").count().collect()
    assert per and all(r["count"] == 8 for r in per)


def test_closure_and_item_driven_extracts_tag_the_right_rows(spark, sf001, duck):
    rows = W.changed_order_closure(spark, sf001).collect()
    touched = {r[0] for r in duck.execute(WS.TOUCHED_ORDER_IDS_SQL).fetchall()}
    orders = [json.loads(r["row_json"]) for r in rows if r["table_name"] == "salesorder"]
    items = [json.loads(r["row_json"]) for r in rows if r["table_name"] == "salesorderitem"]
    assert {o["id"] for o in orders} == touched
    assert {i["order_id"] for i in items} <= touched
    want_items = duck.execute(
        f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM salesorderitem WHERE order_id IN ({WS.TOUCHED_ORDER_IDS_SQL}))"
    ).fetchall()[0][0]
    assert len(items) == want_items
    assert all(len(r["row_json"]) > 2 for r in rows)
    sample = orders[0]
    assert set(sample) == set(ORDER.fieldNames())
    assert len(sample["created_at"]) == len("2023-11-24 00:00:00.000000")
    driven = W.item_driven_extract(spark, sf001).collect()
    assert {r["table_name"] for r in driven} <= {"salesorder", "salesorderitem", "customer"}


def test_offset_pages_are_disjoint_and_complete(spark):
    df = spark.range(0, 2345).select((F.col("id") * 7919 % 2345).alias("item_id"), F.lit(1).alias("order_id"))
    pages = extract.offset_pages(df, [F.col("item_id"), F.col("order_id")], 100).collect()
    assert len(pages) == 2345
    assert sorted((r["page_no"], r["page_pos"]) for r in pages) == [(i // 100, i % 100) for i in range(2345)]
    assert all(r["item_id"] == r["page_no"] * 100 + r["page_pos"] for r in pages)


def test_csv_records_parse_quotes_and_quarantine_bad_records(spark):
    # Invented CSV records for the test.
    header = "id,first_name,last_name,gender,email,billing_address,shipping_address\r"
    lines = [
        ("f.csv", 1, header),
        ("f.csv", 2, '7,Ann,Lee,Female,a@x.com,,"1 Main St, Apt 2"\r'),
        ("f.csv", 3, '8,"Bo ""B""",Day,"""Male""",b@x.com,"line\nbreak",Road \r'),
        ("f.csv", 4, "\r"),
        ("f.csv", 5, "9,Cut,Short\r"),
        ("f.csv", 6, 'x9,A,B,C,D,E,F\r'),
        ("f.csv", 7, '10,"open,A,B,C,D,E\r'),
    ]
    parsed = parse_customer_records(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    rows = {r["line_no"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2]["billing_address"] is None and rows[2]["shipping_address"] == "1 Main St, Apt 2"
    assert rows[3]["first_name"] == 'Bo "B"' and rows[3]["gender"] == '"Male"'
    assert rows[3]["billing_address"] == "line\nbreak" and rows[3]["shipping_address"] == "Road "
    bad = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert bad[4].startswith("field_count") and bad[5].startswith("field_count")
    assert bad[6] == "id_not_integer" and bad[7] == "unbalanced_quotes"


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _write_batch(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{uuid.uuid4().hex}")


def test_incremental_ingest_keeps_newest_across_restarts_and_replays(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, target, ckpt = f"{base}/in", f"{base}/target", f"{base}/ckpt"
    t = [dt(2023, 1, d) for d in range(1, 6)]

    def item(i, ts, qty):
        return (i, 1, 1, "K", "N", qty, D("1.00"), D("1.00"), t[0], ts)

    _write_batch(spark, [item(1, t[2], 3), item(2, t[1], 1), item(None, t[1], 9)], src, ITEM)
    first = incremental_ingest(spark, src + "/*", target, ckpt, ITEM)
    assert {r["item_id"]: r["qty_ordered"] for r in first.collect()} == {1: 3, 2: 1}
    # A late, older version of item 1 and a newer version of item 2 arrive after a restart.
    _write_batch(spark, [item(1, t[1], 7), item(2, t[4], 5), item(3, None, 4)], src, ITEM)
    second = incremental_ingest(spark, src + "/*", target, ckpt, ITEM)
    assert {r["item_id"]: r["qty_ordered"] for r in second.collect()} == {1: 3, 2: 5, 3: 4}
    # No new files: nothing changes.
    third = incremental_ingest(spark, src + "/*", target, ckpt, ITEM)
    assert sorted(map(tuple, third.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)


def test_order_stream_upsert_newest_wins_and_quarantines(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{base}/in"
    t = [dt(2023, 1, d) for d in range(1, 6)]
    snapshot = spark.createDataFrame([(1, 1, "SO1", t[0], t[2], D("5.00"), 1), (2, 1, "SO2", t[0], t[2], D("5.00"), 1)],
                                     ORDER)
    _write_batch(spark, [(1, 1, " SO1 ", t[0], t[3], D("6.00"), 2),   # newer: wins, number cleaned
                         (2, 1, "SO2", t[0], t[1], D("9.00"), 9),          # older: ignored
                         (2, 1, "SO2", t[0], t[4], D("-1.00"), 9),         # invalid: quarantined
                         (3, 1, "SO3", t[0], t[1], D("1.00"), 1)], src, ORDER)
    out = order_stream_upsert(spark, src + "/*", snapshot, f"{base}/target", f"{base}/ckpt", f"{base}/q", ORDER)
    got = {r["id"]: (r["order_number"], r["order_total"]) for r in out.collect()}
    assert got == {1: ("SO1", D("6.00")), 2: ("SO2", D("5.00")), 3: ("SO3", D("1.00"))}
    assert spark.read.parquet(f"{base}/q").count() == 1


def test_cascade_keys_follows_deletions_and_merges(spark, sf001, duck):
    got = W.cascade_keys(spark, sf001).collect()
    from shopflow.plans.warehouse_sql import MART_WITH_SQL
    survivors = dict(duck.execute(MART_WITH_SQL + """,
        s AS (SELECT email, MIN(id) AS keep FROM ods_customer GROUP BY email)
        SELECT c.id, s.keep FROM ods_customer c JOIN s USING (email)""").fetchall())
    orders = dict(duck.execute(MART_WITH_SQL + "SELECT id, customer_id FROM ods_order").fetchall())
    for r in got:
        if r["table_name"] == "salesorder" and r["action"] == "deleted":
            assert r["old_parent"] not in survivors and r["new_parent"] is None
        elif r["table_name"] == "salesorder":
            assert survivors[r["old_parent"]] == r["new_parent"] != r["old_parent"]
    deleted_ids = {r[0] for r in duck.execute(MART_WITH_SQL + """SELECT DISTINCT id FROM shop_customer
        WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM ods_customer)""").fetchall()}
    expected_orders = {i for i, c in orders.items() if c in deleted_ids or (c in survivors and survivors[c] != c)}
    assert {r["row_key"] for r in got if r["table_name"] == "salesorder"} == expected_orders
    deleted = {r["row_key"] for r in got if r["table_name"] == "salesorder" and r["action"] == "deleted"}
    assert all(r["old_parent"] in deleted for r in got if r["table_name"] == "salesorderitem")


def test_batch_transform_cleans_every_page_like_the_column_function(spark, sf001):
    from shopflow.functions.text import clean_text
    out = sorted(map(tuple, W.batch_transform_pages(spark, sf001).collect()), key=str)
    items = W.changed_items(spark, sf001)
    want = items.select(*[clean_text(c).alias(c) if c in ("product_sku", "product_name") else F.col(c)
                          for c in items.columns])
    assert out == sorted(map(tuple, want.collect()), key=str)


def test_ods_load_accounts_for_every_order_row(spark, sf001):
    from shopflow.plans import warehouse
    from shopflow.sources.sinks import TableStore
    from shopflow.sources.tables import source_tables
    store = TableStore(spark, prefix=f"t{uuid.uuid4().hex[:8]}_")
    src = source_tables(spark, sf001)
    counts = {r["table_name"]: r["row_count"] for r in warehouse.ods_load(store, src).collect()}
    rejected = store.read("ods_rejected").where(F.col("source") == "salesorder")
    by_reason = {r["reject_reason"]: r["count"] for r in rejected.groupBy("reject_reason").count().collect()}
    raw = src["salesorder"].count()
    assert counts["salesorder"] + sum(by_reason.values()) == raw
    assert by_reason.get("superseded", 0) > 0 and by_reason.get("customer_missing", 0) > 0
    assert counts["salesorder"] == store.read("ods_salesorder").count()
    audit = {r["table_name"]: r for r in store.read("load_audit").collect()}
    assert json.loads(audit["ods.salesorder"]["data_quality"])["row_count"] == counts["salesorder"]


def test_landing_load_advances_the_saved_window(spark, sf001):
    from shopflow.plans import warehouse
    from shopflow.sources.sinks import TableStore
    from shopflow.sources.tables import source_tables
    store = TableStore(spark, prefix=f"t{uuid.uuid4().hex[:8]}_")
    src = source_tables(spark, sf001)
    assert warehouse.next_window(store, "landing", dt(2023, 11, 25)) == (dt(2023, 11, 24), dt(2023, 11, 25))
    counts = {r["table_name"]: r["row_count"] for r in
              warehouse.landing_load(store, src, dt(2023, 11, 24), dt(2023, 11, 25)).collect()}
    assert counts["salesorderitem"] == store.read("lz_salesorderitem").count()
    assert warehouse.next_window(store, "landing", dt(2023, 12, 9)) == (dt(2023, 11, 25), dt(2023, 11, 26))
    audit = {r["table_name"]: r["data_quality"] for r in store.read("load_audit").collect()}
    assert audit["lz.customer"] is None and audit["lz.salesorderitem"] is None


def test_summary_is_replaced_whole_and_analysis_run_saves_its_outputs(spark, sf001):
    from shopflow.sources.sinks import TableStore
    first = A.summary_publish(spark, sf001).collect()
    second = A.summary_publish(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert spark.table("monthly_sales_summary").count() == len(second)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rfm = A.analysis_report(spark, sf001, out_dir=out)
    assert rfm.count() == A.customer_rfm(spark, sf001).count()
    monthly = spark.read.option("header", True).csv(f"{out}/sales_monthly")
    assert "order_month" in monthly.columns and monthly.count() == len(second)
    assert spark.read.option("header", True).csv(f"{out}/customer_rfm").count() == rfm.count()
    assert spark.read.parquet(f"{out}/mart_features").count() == A.mart(spark, sf001).count()
    total = sum(r["total_sales"] for r in second)
    assert total == pytest.approx(sum(r["monetary"] for r in rfm.collect()))
    assert TableStore(spark).exists("customer_rfm")


def test_bucketed_mart_has_sixteen_buckets_and_consolidation_removes_them(spark, sf001):
    import re

    def current_version():
        text = spark.sql("SHOW CREATE TABLE mart_bucketed").collect()[0][0]
        return re.search(r"mart_bucketed__v[0-9a-f]+", text).group(0)

    def buckets(table):
        info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        return info.get("Num Buckets"), info.get("Bucket Columns")

    stored = W.hash_bucket_table(spark, sf001)
    assert buckets(current_version()) == ("16", "[`item_id`]")
    plain = W.consolidate_table(spark, sf001)
    assert buckets(current_version()) == (None, None)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
    assert spark.table("mart_bucketed").count() == stored.count()
