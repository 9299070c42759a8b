"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import dedup, extract, joins, validate
from shopflow.plans import analysis_jobs as A
from shopflow.plans import warehouse
from shopflow.plans import warehouse_jobs as W
from shopflow.plans.store import build_mart, build_store
from shopflow.schemas import SOURCE_SCHEMAS
from shopflow.sources.tables import read_table, source_tables
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_predicate_reaches_the_parquet_scan(spark, sf001):
    df = extract.window_filter(read_table(spark, sf001, "salesorderitem"))
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(modified_at" in pushed[0] and "LessThan(modified_at" in pushed[0]


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    items = read_table(spark, sf001, "salesorderitem")
    plan = _plan(dedup.ods_product(validate.valid_products(items).valid))
    # Printed top-down: a limit per product_id must sit below the exchange on product_id,
    # so each task keeps one row per product before anything is shuffled.
    exchange = plan.find("Exchange hashpartitioning(product_id")
    assert exchange != -1 and "WindowGroupLimit [product_id" in plan[exchange:]


def test_projection_is_pruned_at_the_scan(spark, sf001):
    df = A.distinct_counts(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,first_name:string" in plan  # customers read for validation
    item_scans = [line for line in plan.splitlines() if "salesorderitem.parquet" in line or "ReadSchema" in line]
    assert item_scans


def test_small_dimensions_are_broadcast_and_large_ones_salted(spark):
    fact = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    dim = spark.range(0, 10).select(F.col("id").alias("dk"))
    assert "BroadcastHashJoin" in _plan(joins.dimension_join(fact, dim, "k", "dk", "inner", dim_rows=10))
    salted = _plan(joins.dimension_join(fact, dim, "k", "dk", "inner", broadcast_rows=5, hot_fraction=0.05,
                                        dim_rows=10))
    assert "_salt" in salted and "Union" not in salted


def test_the_mart_scans_each_source_as_often_above_the_broadcast_limit(spark, sf001):
    """Hot customers and products are spread in the same pass, not split off into one of their own."""
    src = source_tables(spark, sf001)
    store = build_store(src["customer"], src["salesorder"], src["salesorderitem"])
    few, many = (build_mart(store, customer_rows=10, product_rows=10, broadcast_rows=limit) for limit in (10, 5))

    def scans(mart):
        return mart._jdf.queryExecution().sparkPlan().toString().count("FileScan")

    assert "_salt" in _plan(many) and scans(many) == scans(few)
    assert_same_rows(many.collect(), few.collect())


def test_mart_and_sales_plans_have_no_python(spark, sf001):
    for df in [A.mart(spark, sf001), A.sales_monthly(spark, sf001), A.customer_rfm(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("changed", [extract.changed_items, extract.changed_orders])
def test_window_extraction_sends_keys_to_the_whole_tables(spark, changed):
    orders = spark.range(40).selectExpr("id", "IF(id = 3, TIMESTAMP_NTZ '2023-11-24 08:00:00', TIMESTAMP_NTZ '2023-01-01 08:00:00') AS modified_at")
    items = spark.range(80).selectExpr("id AS item_id", "id % 50 AS order_id",
                                       "IF(id IN (5, 45), TIMESTAMP_NTZ '2023-11-24 09:00:00', TIMESTAMP_NTZ '2023-01-01 09:00:00') AS modified_at")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = changed(items, orders) if changed is extract.changed_items else changed(orders, items)
        assert "SortMergeJoin" not in _plan(rows)
        # Item 45 has no order.
        assert sorted(row[0] for row in rows.collect()) == ([3, 5, 53] if changed is extract.changed_items else [3, 5])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_backfill_sends_keys_to_the_whole_tables(spark):
    times = "IF(id = 3, TIMESTAMP_NTZ '2023-11-02 08:00:00', TIMESTAMP_NTZ '2023-01-01 08:00:00') AS modified_at"
    src = {"customer": spark.range(9), "salesorder": spark.range(40).selectExpr("id", "id % 9 AS customer_id", times),
           "salesorderitem": spark.range(80).selectExpr("id AS item_id", "id % 40 AS order_id", times)}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sets = warehouse.backfill_sets(src, date(2023, 11, 1), date(2023, 11, 7))
        assert "SortMergeJoin" not in _plan(sets["salesorderitem"]) + _plan(sets["salesorder"])
        assert sorted(row["item_id"] for row in sets["salesorderitem"].collect()) == [3, 43]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_pruned_items_are_read_from_where_they_were_stored(spark, tmp_path):
    time = datetime(2023, 11, 2)
    rows = {"shop_customer": [(1, "Ann", "Lee", "Female", "ann@example.org", "1 Main Street", "1 Main Street")],
            "salesorder": [(1, 1, "SO00-00000001", time, time, Decimal(5), 1)],
            "salesorderitem": [(k, order, 1, "SK1", "Hat", 1, Decimal(5), Decimal(5), time, time) for k, order in ((1, 1), (2, 7))]}
    for name, table in rows.items():
        spark.createDataFrame(table, SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = W.prune_orphan_items(spark, str(tmp_path))
    assert [row["item_id"] for row in kept.collect()] == [1]
    plan = _plan(kept)
    assert "Join" not in plan and "Exchange" not in plan
