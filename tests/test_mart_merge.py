"""Loads that merge into the stored mart, compared with plain SQL, repeated and resumed."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopflow.plans import mart_merge_jobs, mart_merge_sql, warehouse
from shopflow.sources.sinks import TableStore
from shopflow.sources.tables import read_table, source_tables
from tests.conftest import assert_same_rows, data_root, duck_over

JOBS = ["mart_load_merge", "warehouse_catch_up", "warehouse_initial_load", "mart_reconciliation", "summary_restatement"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_merging_loads_match_sql(spark, job, folder):
    path = os.path.join(data_root(), folder)
    duck = duck_over(path)
    duck.execute(f"CREATE VIEW mart_snapshot AS SELECT * FROM read_parquet('{path}/mart_snapshot.parquet')")
    found = getattr(mart_merge_jobs, job)(spark, path)
    want = duck.execute(f"SELECT {', '.join(found.columns)} FROM ({getattr(mart_merge_sql, job.upper() + '_SQL')})").fetchall()
    assert want
    assert_same_rows([tuple(r) for r in found.collect()], want, found.columns)


def test_a_merge_rewrites_the_touched_months_only(spark, sf0001, tmp_path):
    store, src = TableStore(spark, str(tmp_path), "months_"), source_tables(spark, sf0001)
    warehouse.start_history(store, read_table(spark, sf0001, "mart_snapshot"))
    folder = next((tmp_path / "months_dm_sales_order_item_flat").glob("v=*"))

    def files():
        return {path.relative_to(folder) for path in folder.glob("order_month=*/*.parquet")}

    before, window = files(), (datetime(2023, 11, 24), datetime(2023, 11, 25))
    merged, months = warehouse.mart_load_merge(store, src, *window)
    assert {row.action for row in merged.select("action").distinct().collect()} >= {"insert", "unchanged"}
    assert 0 < len(months) < len({path.parent for path in before})
    changed = {path.parent.name for path in before ^ files()}
    assert changed == {f"order_month={month}" for month in months}
    later = TableStore(spark, str(tmp_path), "months_")
    assert later.read(warehouse.MART_TABLE).count() == read_table(spark, sf0001, "mart_snapshot").count() + merged.where("action = 'insert'").count()
    plan = later.read(warehouse.MART_TABLE).where(F.col("order_month").isin(months))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan or "PartitionFilters: [order_month" in plan
    again, _ = warehouse.mart_load_merge(later, src, *window)
    assert [row.action for row in again.select("action").distinct().collect()] == ["unchanged"]


def test_a_month_that_all_rows_leave_is_emptied(spark, sf0001, tmp_path):
    store, rows = TableStore(spark, str(tmp_path), "moved_"), read_table(spark, sf0001, "mart_snapshot")
    row = rows.orderBy("item_id").limit(1)
    warehouse.start_history(store, row)
    warehouse.merge_months(store, row.withColumn("order_created_at", F.expr("order_created_at + INTERVAL 2 MONTHS")), datetime(2024, 1, 1))
    assert TableStore(spark, str(tmp_path), "moved_").read(warehouse.MART_TABLE).count() == 1


def test_catch_up_resumes_after_a_failed_day(spark, sf0001, tmp_path, monkeypatch):
    """A failed check leaves the mart and the position as they were; the next call loads that day."""
    src, first = source_tables(spark, sf0001), read_table(spark, sf0001, "mart_snapshot")
    days = datetime(2023, 11, 24), datetime(2023, 11, 25, 12)
    store = TableStore(spark, str(tmp_path), "stopped_")
    with monkeypatch.context() as patch:
        def fail(report):
            raise warehouse.ValidationError("made to fail")
        patch.setattr(warehouse.quality, "raise_on_violations", fail)
        with pytest.raises(warehouse.ValidationError):
            warehouse.catch_up(store, src, *days, first)
    later = TableStore(spark, str(tmp_path), "stopped_")
    assert warehouse.saved_position(later, "catch_up") is None
    assert_same_rows(later.read(warehouse.MART_TABLE).drop("loaded_day", "order_month").collect(), first.collect())
    loaded = warehouse.catch_up(later, src, *days, first)
    assert loaded.where("loaded_day = DATE '2023-11-24'").count() > 0
    assert warehouse.saved_position(TableStore(spark, str(tmp_path), "stopped_"), "catch_up") == datetime(2023, 11, 25)
