"""Loads that keep the mart's history, and what they change: merges, catch-up, first load, reconciliation, restatement."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import money_sum
from shopflow.operators.extract import DEFAULT_END, DEFAULT_START
from shopflow.operators.reconcile import mart_reconciliation as reconcile
from shopflow.plans import warehouse
from shopflow.schemas import MART_COLUMNS
from shopflow.sources.csv_records import parse_customer_records
from shopflow.sources.sinks import TableStore
from shopflow.sources.tables import read_table, source_tables

# The shop's clock: four hours ahead of UTC all year.
SOURCE_ZONE = "+04:00"


def merged_history(spark: SparkSession, data_dir: str, start, end) -> tuple[TableStore, DataFrame, list[str]]:
    """Start a mart from the stored snapshot and merge a window into it; returns its store, the merged rows and their months."""
    store = TableStore(spark, prefix=f"history{uuid.uuid4().hex[:10]}_")
    warehouse.start_history(store, read_table(spark, data_dir, "mart_snapshot"))
    return store, *warehouse.mart_load_merge(store, source_tables(spark, data_dir), start, end, audit_seed=read_table(spark, data_dir, "load_audit"))


def mart_load_merge(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Upsert a window's rows into the stored mart; each row says whether it was inserted, updated or left."""
    store, merged, months = merged_history(spark, data_dir, start, end)
    others = store.read(warehouse.MART_TABLE).where(~F.col(warehouse.MONTH).isin(months))
    return merged.unionByName(others.withColumn("action", F.lit("unchanged"))).select(*MART_COLUMNS, "action")


def warehouse_catch_up(spark: SparkSession, data_dir: str, position: datetime = datetime(2023, 11, 20),
                       now: datetime = datetime(2023, 11, 27, 9, 30)) -> DataFrame:
    """Make up for the days since the last load; the position is kept per source folder and first position."""
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {position}".encode()).hexdigest()[:10]
    return warehouse.catch_up(TableStore(spark, prefix=f"daily{tag}_"), source_tables(spark, data_dir), position, now,
                              read_table(spark, data_dir, "mart_snapshot"), read_table(spark, data_dir, "load_audit"))


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole source, customers from CSV files included, into a mart in UTC."""
    parsed = parse_customer_records(read_table(spark, data_dir, "customer_csv_lines"))
    return warehouse.initial_load(TableStore(spark), source_tables(spark, data_dir), parsed, SOURCE_ZONE,
                                  read_table(spark, data_dir, "load_audit")).select(*MART_COLUMNS)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say of every source item whether it reached the mart or what stopped it; also stores the totals per outcome."""
    store, src = TableStore(spark), source_tables(spark, data_dir)
    rows = store.write(reconcile(src["customer"], src["salesorder"], src["salesorderitem"]), "mart_reconciliation")
    store.write(rows.groupBy("outcome").agg(F.count("*").alias("items"), F.sum("amount").alias("amount")),
                "mart_reconciliation_totals")
    return rows


def monthly_figures(mart: DataFrame, prefix: str, *more) -> DataFrame:
    """Sales, orders and quantity per month of order creation, named with ``prefix``."""
    return mart.groupBy(F.date_format("order_created_at", "yyyy-MM").alias("month")).agg(
        money_sum("item_unit_total").alias(f"{prefix}_sales"), F.count_distinct("order_id").alias(f"{prefix}_orders"),
        F.sum("item_qty_order").alias(f"{prefix}_qty"), *more)


def summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the default window into the stored mart, refresh the published monthly summary and say what changed.

    Only the months that the merge touched are computed anew; the summary keeps its figures of all others.
    """
    before = monthly_figures(read_table(spark, data_dir, "mart_snapshot"), "old")
    store, merged, months = merged_history(spark, data_dir, DEFAULT_START, DEFAULT_END)
    summary = store.write(before, "monthly_sales_summary_before")
    new = monthly_figures(merged, "total", F.count_if(F.col("action") != "unchanged").alias("restated_rows"))
    others = summary.where(~F.col("month").isin(months)).select(
        "*", F.col("old_sales").alias("total_sales"), F.col("old_orders").alias("total_orders"), F.col("old_qty").alias("total_qty"),
        F.lit(0).cast("long").alias("restated_rows"))
    touched = summary.where(F.col("month").isin(months)).join(new, "month", "full_outer").na.fill(0)
    shared = TableStore(spark)
    restated = shared.write(touched.unionByName(others), "monthly_sales_restated", publish=False)
    shared.write(restated.where("total_orders > 0").select("month", "total_sales", "total_orders", "total_qty"), "monthly_sales_summary", publish=False)
    shared.publish()
    return restated
