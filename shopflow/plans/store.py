"""Lazy construction of the operational store and the mart from landing rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import dedup, joins, validate
from shopflow.sources.tables import source_tables


@dataclass
class OperationalStore:
    """The four operational tables and every row they turned away, with a reason."""

    customer: DataFrame
    salesorder: DataFrame
    product: DataFrame
    salesorderitem: DataFrame
    rejected: dict[str, DataFrame]

    def tables(self) -> dict[str, DataFrame]:
        return {"customer": self.customer, "salesorder": self.salesorder,
                "product": self.product, "salesorderitem": self.salesorderitem}


def build_store(customers: DataFrame, orders: DataFrame, items: DataFrame, **join_kw) -> OperationalStore:
    """Validate, clean, deduplicate, then prune orphans once, in that order.

    Deduplication happens before pruning, so a version that lost to a winner
    which is later pruned does not come back.
    """
    vc = validate.valid_customers(customers)
    vo = validate.valid_orders(orders)
    vi = validate.valid_items(items)
    vp = validate.valid_products(items)
    cust = dedup.ods_customer(vc.valid)
    order_dedup = dedup.ods_order(vo.valid)
    product = dedup.ods_product(vp.valid)
    item_dedup = dedup.ods_item(vi.valid)
    order_kept, order_orphans = joins.prune_orphan_orders(order_dedup, cust, **join_kw)
    item_kept, item_orphans = joins.prune_orphan_items(item_dedup, order_kept, product, **join_kw)
    rejected = {
        "customer": vc.rejected,
        "salesorder": vo.rejected,
        "salesorder_orphans": order_orphans,
        "salesorderitem": vi.rejected,
        "salesorderitem_orphans": item_orphans,
        "product": vp.rejected,
    }
    return OperationalStore(cust, order_kept, product, item_kept, rejected)


def build_mart(store: OperationalStore, **join_kw) -> DataFrame:
    """The flat sales mart from an operational store (``customer_rows``/``product_rows`` bound the dimensions)."""
    return joins.sales_flat(store.salesorderitem, store.salesorder, store.customer, store.product, **join_kw)


def mart_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart computed lazily from the source tables in ``data_dir``.

    The operational tables are unique per key, so the mart can join the
    deduplicated tables directly: an inner join to customers removes the
    same orders that orphan pruning would, and likewise for items.
    """
    src = source_tables(spark, data_dir)
    vc = validate.valid_customers(src["customer"]).valid
    vo = validate.valid_orders(src["salesorder"]).valid
    vi = validate.valid_items(src["salesorderitem"]).valid
    vp = validate.valid_products(src["salesorderitem"]).valid
    # Deduplication only shrinks a table, so the source row counts (read from
    # Parquet metadata) bound the dimensions without computing them.  Beyond a
    # million items the products, which are far fewer, are counted roughly.
    products = src["salesorderitem"].count()
    if products > 1_000_000:
        products = int(1.2 * src["salesorderitem"].agg(F.approx_count_distinct("product_id")).first()[0])
    return joins.sales_flat(dedup.ods_item(vi), dedup.ods_order(vo), dedup.ods_customer(vc),
                            dedup.ods_product(vp), customer_rows=src["customer"].count(),
                            product_rows=products)


def _read_sql(name: str) -> str:
    from pathlib import Path
    return (Path(__file__).with_name(name)).read_text()


# The mart in plain SQL: a WITH clause ending in a ``mart`` view.  Queries
# over the mart append their SELECT to it.
MART_WITH_SQL = _read_sql("sales_mart.sql")
SALES_MART_SQL = MART_WITH_SQL + "SELECT * FROM mart"
