"""Edge cases of cleaning, validation, deduplication, pruning and extraction on small invented rows."""

from __future__ import annotations

from datetime import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopflow.functions.text import clean_text
from shopflow.operators import dedup, extract, joins, merge, validate
from shopflow.schemas import CUSTOMER, ITEM, ORDER


def test_clean_text_removes_controls_nbsp_and_c2_only(spark):
    rows = [("\tAnn  ",), ("Jo\u0085hn",), ("Â Bob  Lee ",), ("cntrl:",), (None,), (" ",)]
    out = [r[0] for r in spark.createDataFrame(rows, "v string").select(clean_text("v")).collect()]
    assert out == ["Ann", "John", "Bob  Lee", "cntrl:", None, ""]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("  x\u0085 y\r\n",)], "v string")
    once = df.select(clean_text("v").alias("v"))
    assert once.select(clean_text("v")).collect() == once.collect()


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER)


def test_valid_customers_gender_and_email_rules(spark):
    # Invented customers for the test.
    base = ("Ann", "Lee", None, "ann@example.com", None, "1 Road")
    rows = [
        (1,) + base,
        (2,) + base[:2] + ("FEMALE",) + base[3:],
        (3,) + base[:2] + ("",) + base[3:],
        (4,) + base[:2] + ("Femal",) + base[3:],
        (5,) + base[:3] + ("a@b@example.com",) + base[4:],
        (6,) + base[:3] + ("ANN@Example.COM\n",) + base[4:],
        (7,) + base[:3] + ("ann@example",) + base[4:],
        (8,) + base[:5] + (" ",),
    ]
    checked = validate.valid_customers(_customers(spark, rows))
    valid = {r["id"]: r for r in checked.valid.collect()}
    assert sorted(valid) == [1, 2, 6]
    assert valid[1]["gender"] is None and valid[2]["gender"] == "Female"
    assert valid[6]["email"] == "ann@example.com"
    reasons = {r["id"]: r["reject_reason"] for r in checked.rejected.collect()}
    assert reasons == {3: "gender_invalid", 4: "gender_invalid", 5: "email_invalid", 7: "email_invalid",
                       8: "shipping_address_missing"}


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER)


def test_valid_orders_zero_kept_negative_and_backwards_rejected(spark):
    t0, t1 = dt(2023, 1, 1), dt(2023, 1, 2)
    rows = [(1, 1, "SO1", t0, t1, D("0.00"), 0), (2, 1, "SO2", t0, t1, D("-1.00"), 1),
            (3, 1, "SO3", t1, t0, D("5.00"), 1), (4, 1, " \t", t0, t1, D("5.00"), 1)]
    valid = [r["id"] for r in validate.valid_orders(_orders(spark, rows)).valid.collect()]
    assert valid == [1]


def test_ods_order_older_valid_version_wins_and_number_goes_to_newer_id(spark):
    t0, t1, t2 = dt(2023, 1, 1), dt(2023, 1, 2), dt(2023, 1, 3)
    rows = [
        (1, 1, "SO1", t0, t1, D("10.00"), 1),
        (1, 1, "SO1", t0, t2, D("-3.00"), 1),   # newest version is invalid
        (2, 1, "SO2", t0, t1, D("5.00"), 1),
        (3, 1, "SO2 ", t0, t2, D("6.00"), 1),   # takes order 2's number later
    ]
    out = dedup.ods_order(validate.valid_orders(_orders(spark, rows)).valid)
    got = {r["id"]: r["order_total"] for r in out.collect()}
    assert got == {1: D("10.00"), 3: D("6.00")}


def _items(spark, rows):
    return spark.createDataFrame(rows, ITEM)


def test_ods_product_null_time_wins_and_shared_sku_loser_goes(spark):
    t0, t1 = dt(2023, 1, 1), dt(2023, 1, 2)
    rows = [
        (1, 1, 10, "SKU-A", "Shirt", 1, D("1.00"), D("1.00"), t0, t0),
        (2, 1, 10, "SKU-A", "Shirt v2", 1, D("1.00"), D("1.00"), t0, None),
        (3, 1, 11, "SKU-A", "Other", 1, D("1.00"), D("1.00"), t0, t1),
        (4, 1, 12, "SKU-B", "Hat", 1, D("1.00"), D("1.00"), t0, t0),
    ]
    prods = dedup.ods_product(validate.valid_products(_items(spark, rows)).valid)
    got = {r["product_id"]: r["product_name"] for r in prods.collect()}
    assert got == {10: "Shirt v2", 12: "Hat"}


def test_rejected_customer_takes_orders_and_items_with_it(spark):
    t0, t1 = dt(2023, 1, 1), dt(2023, 1, 2)
    customers = _customers(spark, [(1, "A", "B", None, "a@example.com", None, "x"),
                                   (2, "C", "D", None, "bad@", None, "y")])
    orders = _orders(spark, [(10, 1, "S10", t0, t1, D("1.00"), 1), (20, 2, "S20", t0, t1, D("1.00"), 1)])
    items = _items(spark, [(100, 10, 5, "K", "N", 1, D("1.00"), D("1.00"), t0, t1),
                           (200, 20, 5, "K", "N", 1, D("1.00"), D("1.00"), t0, t1)])
    cust = dedup.ods_customer(validate.valid_customers(customers).valid)
    kept_orders, rejected_orders = joins.prune_orphan_orders(dedup.ods_order(validate.valid_orders(orders).valid),
                                                             cust)
    products = dedup.ods_product(validate.valid_products(items).valid)
    kept_items, rejected_items = joins.prune_orphan_items(dedup.ods_item(validate.valid_items(items).valid),
                                                          kept_orders, products)
    assert [r["id"] for r in kept_orders.collect()] == [10]
    assert [r["id"] for r in rejected_orders.collect()] == [20]
    assert [r["item_id"] for r in kept_items.collect()] == [100]
    assert [(r["item_id"], r["reject_reason"]) for r in rejected_items.collect()] == [(200, "order_missing")]


def test_dimension_join_split_path_matches_broadcast_path(spark):
    # Force the shuffle path with hot-key splitting and compare with the broadcast path.
    fact = spark.range(0, 2000).select((F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50))
                                       .alias("k"), F.col("id").alias("v"))
    dim = spark.range(0, 40).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("w"))
    for how in ["inner", "left", "left_semi", "left_anti"]:
        a = joins.dimension_join(fact, dim, "k", "dk", how, broadcast_rows=10**9).collect()
        b = joins.dimension_join(fact, dim, "k", "dk", how, broadcast_rows=0, hot_fraction=0.1).collect()
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str), how


def test_window_edges_and_sibling_rule(spark):
    start, end = dt(2023, 11, 24), dt(2023, 11, 25)
    old = dt(2023, 1, 1)
    orders = _orders(spark, [(1, 1, "S1", old, old, D("1.00"), 2), (2, 1, "S2", old, start, D("1.00"), 1),
                             (3, 1, "S3", old, start, D("1.00"), 0), (4, 1, "S4", old, end, D("1.00"), 1)])
    items = _items(spark, [
        (10, 1, 5, "K", "N", 1, D("1.00"), D("1.00"), old, start),   # changed at the start: in
        (11, 1, 5, "K", "N", 1, D("1.00"), D("1.00"), old, old),     # sibling, unchanged: out
        (20, 2, 5, "K", "N", 1, D("1.00"), D("1.00"), old, old),     # its order changed: in
        (40, 4, 5, "K", "N", 1, D("1.00"), D("1.00"), old, old),     # order changed at the end: out
        (50, 9, 5, "K", "N", 1, D("1.00"), D("1.00"), old, start),   # no order row: out
    ])
    got_items = sorted(r["item_id"] for r in extract.changed_items(items, orders, start, end).collect())
    got_orders = sorted(r["id"] for r in extract.changed_orders(orders, items, start, end).collect())
    assert got_items == [10, 20]
    assert got_orders == [1, 2]   # order 3 changed but has no items


def test_upsert_actions(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, v string")
    updates = spark.createDataFrame([(2, "b"), (3, "c"), (4, "d"), (1, "z")], "id long, v string")
    got = {r["id"]: (r["v"], r["action"]) for r in merge.upsert_changed(target, updates, "id").collect()}
    assert got == {1: ("z", "update"), 2: ("b", "unchanged"), 3: ("c", "update"), 4: ("d", "insert")}
    again = merge.upsert_changed(merge.upsert_changed(target, updates, "id").drop("action"), updates, "id")
    assert {r["action"] for r in again.collect()} == {"unchanged"}


def test_newest_wins_never_takes_an_older_version(spark):
    cur = spark.createDataFrame([(1, dt(2023, 1, 5), "new"), (2, dt(2023, 1, 1), "old")],
                                "id long, ts timestamp_ntz, v string")
    inc = spark.createDataFrame([(1, dt(2023, 1, 1), "older"), (2, dt(2023, 1, 9), "newer"), (3, None, "x")],
                                "id long, ts timestamp_ntz, v string")
    got = {r["id"]: r["v"] for r in merge.newest_wins(cur, inc, "id", "ts").collect()}
    assert got == {1: "new", 2: "newer", 3: "x"}


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (1, "A")], "k long, v string")
    assert dedup.distinct_rows(df).count() == 3


def test_backfill_resumes_after_completed_days(spark, sf001):
    from datetime import date

    from shopflow.plans import warehouse
    from shopflow.sources.sinks import TableStore
    from shopflow.sources.tables import source_tables
    import uuid
    store = TableStore(spark, prefix=f"t{uuid.uuid4().hex[:8]}_")
    src = source_tables(spark, sf001)
    first = warehouse.landing_backfill(store, src, date(2023, 11, 1), date(2023, 11, 3), days_per_job=2)
    assert first.count() == 9
    done = store.read("lz_backfill_progress").count()
    again = warehouse.landing_backfill(store, src, date(2023, 11, 1), date(2023, 11, 5), days_per_job=2)
    assert again.count() == 15 and store.read("lz_backfill_progress").count() == done + 6


def test_mart_split_join_path_matches_broadcast_path(spark, sf001):
    # The shuffle path with hot customers and products spread over salts gives the same mart.
    from shopflow.plans.store import mart_from_sources
    from shopflow.sources.tables import source_tables
    small = mart_from_sources(spark, sf001)
    src = source_tables(spark, sf001)
    vc = validate.valid_customers(src["customer"]).valid
    vo = validate.valid_orders(src["salesorder"]).valid
    vi = validate.valid_items(src["salesorderitem"]).valid
    vp = validate.valid_products(src["salesorderitem"]).valid
    split = joins.sales_flat(dedup.ods_item(vi), dedup.ods_order(vo), dedup.ods_customer(vc),
                             dedup.ods_product(vp), customer_rows=10**9, product_rows=10**9,
                             broadcast_rows=1000, hot_fraction=0.02)
    assert "_salt" in split._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, small.collect()), key=str)


def test_normalize_nulls_turns_nan_into_null(spark):
    from shopflow.operators.transform import normalize_nulls
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5), (3, None)], "k long, v double")
    assert {r["k"]: r["v"] for r in normalize_nulls(df).collect()} == {1: None, 2: 1.5, 3: None}


def test_time_slices_cover_the_window_and_count_its_rows(spark):
    rows = [(i, 1, 1, "K", "N", 1, D("1.00"), D("1.00"), dt(2023, 11, 24), dt(2023, 11, 24, h, 30))
            for i, h in enumerate([0, 5, 6, 23])]
    out = extract.time_slice_chunks(spark, _items(spark, rows), dt(2023, 11, 24), dt(2023, 11, 25), 420)
    got = [(r["slice_id"], r["slice_start"].hour, r["slice_end"], r["row_count"]) for r in out.orderBy("slice_id").collect()]
    assert got == [(0, 0, dt(2023, 11, 24, 7), 3), (1, 7, dt(2023, 11, 24, 14), 0),
                   (2, 14, dt(2023, 11, 24, 21), 0), (3, 21, dt(2023, 11, 25), 1)]


def test_csv_file_reader_uses_explicit_schema_and_quarantines(spark):
    import tempfile
    from shopflow.sources.csv_records import read_customer_csv
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented customer records for the test.
    text = ('id,first_name,last_name,gender,email,billing_address,shipping_address\r\n'
            '1,Ann,Lee,Female,a@x.com,,"1 Main St, Apt 2"\r\n'
            '2,"Bo ""B""",Day,Male,b@x.com,"two\nlines",Road\r\n'
            'x,Bad,Id,Male,c@x.com,,Road\r\n')
    with open(f"{folder}/customers.csv", "w", newline="") as fh:
        fh.write(text)
    parsed = read_customer_csv(spark, folder)
    rows = {r["id"]: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["shipping_address"] == "1 Main St, Apt 2" and rows[2]["first_name"] == 'Bo "B"'
    assert rows[2]["billing_address"] == "two\nlines"
    assert parsed.quarantine.count() == 1


def test_conform_types_and_daily_window(spark):
    df = spark.createDataFrame([("abcdef", D("1.235"), dt(2024, 1, 1, 12))], "s string, m decimal(10,3), t timestamp_ntz")
    out = validate.conform_types(df, lengths={"s": 3}, decimals={"m": (10, 2)}, zones={"t": ("Asia/Dubai", "UTC")})
    row = out.collect()[0]
    assert row["s"] == "abc" and row["m"] == D("1.24") and row["t"] == dt(2024, 1, 1, 8)
    assert extract.daily_window(dt(2024, 1, 2)) == (dt(2024, 1, 1), dt(2024, 1, 2))
    assert extract.daily_window(dt(2024, 1, 9), last_loaded=dt(2024, 1, 3)) == (dt(2024, 1, 3), dt(2024, 1, 4))


def test_failed_rule_check_stops_before_audit(spark):
    import uuid

    import pytest

    from shopflow.operators.quality import ValidationError, raise_on_violations
    from shopflow.plans import warehouse
    from shopflow.sources.sinks import TableStore
    t0 = dt(2023, 1, 1)
    customers = _customers(spark, [(1, "A", "B", None, "a@example.com", None, "x")])
    orders = _orders(spark, [(10, 1, "S10", t0, t0, D("1.00"), 1)])
    items = _items(spark, [(100, 10, 5, "K", "N", 1, D("1.00"), D("1.00"), t0, t0)])
    store = TableStore(spark, prefix=f"t{uuid.uuid4().hex[:8]}_")
    warehouse.ods_load(store, {"customer": customers, "salesorder": orders, "salesorderitem": items})
    assert store.exists("load_audit")
    # A stored table that breaks a declared rule: the check raises, and nothing is audited after it.
    broken = {k: store.read(v) for k, v in warehouse.ODS.items()}
    broken["salesorder"] = broken["salesorder"].unionByName(broken["salesorder"])
    with pytest.raises(ValidationError):
        warehouse._check_rules(warehouse.ods_rules(broken))
    report = spark.createDataFrame([("r1", 0), ("r2", 3)], "rule string, violations long")
    with pytest.raises(ValidationError, match="r2=3"):
        raise_on_violations(report)
