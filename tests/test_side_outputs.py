"""Rows turned away are stored beside the kept ones: together they are the input again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopflow.plans import warehouse_jobs as jobs
from shopflow.sources.sinks import TableStore
from shopflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("job, source, key, outputs", [
    (jobs.valid_customers, "shop_customer", "id", ["rejected_customer"]),
    (jobs.valid_items, "salesorderitem", "item_id", ["rejected_salesorderitem"]),
    (jobs.prune_orphan_orders, "salesorder", "id", ["rejected_salesorder", "superseded_salesorder", "orphan_salesorder"])])
def test_kept_and_rejected_rows_are_the_input(spark, job, source, key, outputs):
    folder = os.path.join(data_root(), "odd")
    rows = job(spark, folder).select(key)
    for name in outputs:
        turned_away = TableStore(spark).read(name)
        assert turned_away.where(F.col("reject_reason").isNull()).count() == 0
        rows = rows.unionByName(turned_away.select(key))
    keys = read_table(spark, folder, source).select(key)
    assert keys.exceptAll(rows).isEmpty() and rows.exceptAll(keys).isEmpty()
