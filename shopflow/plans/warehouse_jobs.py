"""Warehouse jobs, each a function of (spark, data_dir) over the source tables.

Jobs that only compute return a lazy DataFrame.  Jobs that load (landing,
operational store, mart, audit, summaries, snapshots) write versioned tables
through :class:`~shopflow.sources.sinks.TableStore` under the session's
warehouse folder and return what they stored, read back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import clean_text
from shopflow.operators import dedup, extract, joins, merge, quality, validate
from shopflow.operators.transform import batch_transform, clean_text_page
from shopflow.plans import warehouse
from shopflow.plans.store import build_store, mart_from_sources
from shopflow.schemas import CUSTOMER_COLUMNS, ITEM_COLUMNS, MART_COLUMNS
from shopflow.sources.csv_records import parse_customer_records
from shopflow.sources.sinks import TableStore
from shopflow.sources.tables import read_table, source_tables

START, END = extract.DEFAULT_START, extract.DEFAULT_END


def _src(spark, data_dir):
    return source_tables(spark, data_dir)


# --- cleaning and validation -------------------------------------------------

def clean_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "shop_customer")
    return c.select("id", *[clean_text(x).alias(x) for x in CUSTOMER_COLUMNS[1:]])


def _keep_rejected(checked: validate.Checked, table: str) -> DataFrame:
    """Store the rejected rows, with their reasons, as ``rejected_<table>``; returns the valid ones."""
    TableStore(checked.rejected.sparkSession).write(checked.rejected, f"rejected_{table}")
    return checked.valid


def valid_customers(spark, data_dir):
    return _keep_rejected(validate.valid_customers(read_table(spark, data_dir, "shop_customer")), "customer")


def valid_orders(spark, data_dir):
    return _keep_rejected(validate.valid_orders(read_table(spark, data_dir, "salesorder")), "salesorder")


def valid_items(spark, data_dir):
    return _keep_rejected(validate.valid_items(read_table(spark, data_dir, "salesorderitem")), "salesorderitem")


def valid_products(spark, data_dir):
    return validate.valid_products(read_table(spark, data_dir, "salesorderitem")).valid


def drop_incomplete_items(spark, data_dir):
    return validate.drop_incomplete(read_table(spark, data_dir, "salesorderitem"))


def distinct_items(spark, data_dir):
    return dedup.distinct_rows(read_table(spark, data_dir, "salesorderitem"))


def rejected_rows(spark, data_dir):
    """Rejected raw rows per (table, key), repeats included; NULL keys form one group."""
    src = _src(spark, data_dir)
    parts = [
        validate.valid_customers(src["customer"]).rejected.select(F.lit("customer").alias("table_name"),
                                                                   F.col("id").alias("row_key")),
        validate.valid_orders(src["salesorder"]).rejected.select(F.lit("salesorder").alias("table_name"),
                                                                  F.col("id").alias("row_key")),
        validate.valid_items(src["salesorderitem"]).rejected.select(F.lit("salesorderitem").alias("table_name"),
                                                                     F.col("item_id").alias("row_key")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("table_name", "row_key").agg(F.count("*").alias("rejected"))


# --- operational tables --------------------------------------------------------

def ods_customer(spark, data_dir):
    return dedup.ods_customer(valid_customers(spark, data_dir))


def ods_order(spark, data_dir):
    """The latest valid version of each order; versions that lost are stored as ``superseded_salesorder``."""
    store, valid = TableStore(spark), valid_orders(spark, data_dir)
    latest = store.write(dedup.ods_order(valid), "latest_salesorder")
    store.write(valid.exceptAll(latest).withColumn("reject_reason", F.lit("superseded")), "superseded_salesorder")
    return latest


def ods_product(spark, data_dir):
    return dedup.ods_product(valid_products(spark, data_dir))


def ods_item(spark, data_dir):
    return dedup.ods_item(valid_items(spark, data_dir))


def latest_per_column(spark, data_dir):
    return dedup.latest_per_column(read_table(spark, data_dir, "salesorderitem"))


def min_per_column(spark, data_dir):
    return dedup.min_per_column(valid_customers(spark, data_dir))


def prune_orphan_orders(spark, data_dir):
    """The orders with a customer; the others are stored as ``orphan_salesorder``."""
    orders = ods_order(spark, data_dir).withColumn("reject_reason", F.lit(None).cast("string"))
    flagged = joins.flag_missing_parent(orders, "customer_id", ods_customer(spark, data_dir), "id", "reject_reason", "customer_missing",
                                        dim_rows=read_table(spark, data_dir, "shop_customer").count())
    return TableStore(spark).write_split(flagged, "reject_reason", "pruned_salesorder", "orphan_salesorder")[0]


def prune_orphan_items(spark, data_dir):
    """The items with an order and a product; the others are stored as ``orphan_salesorderitem``.

    Each parent table is stored before its children are looked up in it, and
    kept and rejected items come out of one pass, so nothing is computed twice.
    """
    store, orders = TableStore(spark), prune_orphan_orders(spark, data_dir)
    products = store.write(ods_product(spark, data_dir), "latest_product")
    items = ods_item(spark, data_dir).withColumn("reject_reason", F.lit(None).cast("string"))
    flagged = joins.flag_missing_parent(items, "order_id", orders, "id", "reject_reason", "order_missing", dim_rows=orders.count())
    flagged = joins.flag_missing_parent(flagged, "product_id", products, "product_id", "reject_reason", "product_missing", dim_rows=products.count())
    return store.write_split(flagged, "reject_reason", "pruned_salesorderitem", "orphan_salesorderitem")[0]


def cascade_keys(spark, data_dir):
    """Customer deletions and merges carried down to the operational orders and items.

    Deleted customers are source ids without any valid row; merged customers
    are operational customers sharing one e-mail address, re-keyed to the
    smallest id.  Orders of deleted customers go, with their items; orders
    of merged customers take the surviving id.  Returns the affected rows:
    table_name, row_key, old_parent, new_parent and action.
    """
    src = _src(spark, data_dir)
    customers = dedup.ods_customer(validate.valid_customers(src["customer"]).valid)
    deleted = (src["customer"].select("id").where(F.col("id").isNotNull()).distinct()
               .join(customers.select("id"), "id", "left_anti").select(F.col("id").alias("old_id"), F.lit(None).cast("bigint").alias("new_id")))
    survivor = customers.groupBy("email").agg(F.min("id").alias("new_id"))
    rekeyed = (customers.join(survivor, "email").where(F.col("id") != F.col("new_id"))
               .select(F.col("id").alias("old_id"), "new_id"))
    orders = dedup.ods_order(validate.valid_orders(src["salesorder"]).valid)
    items = dedup.ods_item(validate.valid_items(src["salesorderitem"]).valid)
    after = merge.cascade_keys(deleted.unionByName(rekeyed), orders, "customer_id")
    order_changes = (orders.select("id", F.col("customer_id").alias("old_parent"))
                     .join(after.select("id", F.col("customer_id").alias("new_parent")), "id", "left")
                     .where(~F.col("old_parent").eqNullSafe(F.col("new_parent")))
                     .select(F.lit("salesorder").alias("table_name"), F.col("id").alias("row_key"),
                             "old_parent", "new_parent",
                             F.when(F.col("new_parent").isNull(), "deleted").otherwise("rekeyed").alias("action")))
    deleted_orders = order_changes.where(F.col("action") == "deleted").select(F.col("row_key").alias("id"))
    item_changes = (items.join(deleted_orders, items["order_id"] == deleted_orders["id"], "left_semi")
                    .select(F.lit("salesorderitem").alias("table_name"), F.col("item_id").alias("row_key"),
                            F.col("order_id").alias("old_parent"), F.lit(None).cast("bigint").alias("new_parent"),
                            F.lit("deleted").alias("action")))
    return order_changes.unionByName(item_changes)


def resolve_product_keys(spark, data_dir):
    items = read_table(spark, data_dir, "salesorderitem")
    return extract.resolve_product_keys(items, ods_product(spark, data_dir))


def timestamp_mismatch(spark, data_dir):
    src = _src(spark, data_dir)
    return joins.timestamp_mismatch(src["salesorderitem"], src["salesorder"])


def line_total_mismatch(spark, data_dir):
    return quality.line_total_mismatch(read_table(spark, data_dir, "salesorderitem"))


# --- extraction ----------------------------------------------------------------

def window_filter(spark, data_dir, start=START, end=END):
    return extract.window_filter(read_table(spark, data_dir, "salesorderitem"), start, end)


def changed_items(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    return extract.changed_items(s["salesorderitem"], s["salesorder"], start, end)


def changed_orders(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    return extract.changed_orders(s["salesorder"], s["salesorderitem"], start, end)


def changed_customers(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    return extract.changed_customers(s["customer"], s["salesorder"], s["salesorderitem"], start, end)


def extract_bounds(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    sets = warehouse.select_landing(s, start, end)
    return extract.extract_bounds(spark, {
        "salesorderitem": (sets["salesorderitem"], "item_id", "modified_at"),
        "salesorder": (sets["salesorder"], "id", "modified_at"),
        "customer": (sets["customer"], "id", None),
    })


def changed_order_closure(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    return extract.changed_order_closure(s["customer"], s["salesorder"], s["salesorderitem"], start, end)


def item_driven_extract(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    return extract.item_driven_extract(s["customer"], s["salesorder"], s["salesorderitem"], start, end)


def created_before(spark, data_dir, as_of: date = date(2023, 12, 1)):
    return extract.created_before(read_table(spark, data_dir, "salesorder"), as_of)


def touched_order_ids(spark, data_dir, start=START, end=END):
    s = _src(spark, data_dir)
    return extract.touched_order_ids(s["salesorder"], s["salesorderitem"], start, end)


def key_range_chunks(spark, data_dir, n: int = 4, min_size: int = 1000):
    return extract.key_range_chunks(read_table(spark, data_dir, "salesorderitem"), "item_id", n, min_size)


def time_slice_chunks(spark, data_dir, start=START, end=END, minutes: int = 360):
    return extract.time_slice_chunks(spark, read_table(spark, data_dir, "salesorderitem"), start, end, minutes)


def item_order() -> list:
    """Total order of item rows: keys first (NULLs last), then every other column."""
    return [F.col("item_id").asc_nulls_last(), F.col("order_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ITEM_COLUMNS if c not in ("item_id", "order_id")]


def offset_pages(spark, data_dir, size: int = 10000):
    return extract.offset_pages(changed_items(spark, data_dir), item_order(), size)


def table_diff(spark, data_dir, start=START, end=END, slice_hours: int = 6):
    """The window's changed items, extracted whole and in slices, compared as multisets."""
    s = _src(spark, data_dir)
    whole = extract.changed_items(s["salesorderitem"], s["salesorder"], start, end)
    sliced = None
    t = start
    while t < end:
        nxt = min(t + timedelta(hours=slice_hours), end)
        part = extract.changed_items(s["salesorderitem"], s["salesorder"], t, nxt)
        sliced = part if sliced is None else sliced.unionByName(part)
        t = nxt
    return extract.table_diff(whole, sliced)


def landing_backfill(spark, data_dir, first_day: date = date(2023, 11, 1), last_day: date = date(2023, 11, 30)):
    """Backfill of the landing tables; progress is kept per source, so a rerun resumes that source only."""
    import hashlib
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    store = TableStore(spark, prefix=f"bf{tag}_")
    return warehouse.landing_backfill(store, _src(spark, data_dir), first_day, last_day)


# --- quality ---------------------------------------------------------------------

def row_counts(spark, data_dir):
    names = ["shop_customer", "customer_csv_lines", "salesorder", "salesorderitem", "order_snapshot", "load_audit"]
    return quality.row_counts({n: read_table(spark, data_dir, n) for n in names})


def null_counts(spark, data_dir):
    return quality.null_counts({n: read_table(spark, data_dir, n)
                                for n in ["shop_customer", "salesorder", "salesorderitem"]})


def negative_counts(spark, data_dir):
    return quality.negative_counts({
        "salesorder": (read_table(spark, data_dir, "salesorder"), ["order_total", "total_qty_ordered"]),
        "salesorderitem": (read_table(spark, data_dir, "salesorderitem"), ["qty_ordered", "price", "line_total"]),
    })


def orphan_counts(spark, data_dir):
    s = _src(spark, data_dir)
    return (quality.orphan_count(s["salesorder"], "customer_id", s["customer"], "id", "salesorder.customer_id")
            .unionByName(quality.orphan_count(s["salesorderitem"], "order_id", s["salesorder"], "id",
                                              "salesorderitem.order_id")))


def duplicate_keys(spark, data_dir):
    s = _src(spark, data_dir)
    parts = [
        quality.duplicate_keys(s["customer"], F.col("id"), "shop_customer.id"),
        quality.duplicate_keys(s["salesorder"], F.col("id"), "salesorder.id"),
        quality.duplicate_keys(s["salesorder"], clean_text("order_number"), "salesorder.order_number"),
        quality.duplicate_keys(s["salesorderitem"], F.col("item_id"), "salesorderitem.item_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_check(spark, data_dir):
    snapshot = read_table(spark, data_dir, "order_snapshot")
    return quality.order_constraint_check(snapshot, ods_customer(spark, data_dir))


def raw_flat_rows(spark, data_dir) -> DataFrame:
    """Uncleaned item-order-customer rows named as the mart; repeats multiply."""
    s = _src(spark, data_dir)
    i, o, c = s["salesorderitem"], s["salesorder"], s["customer"]
    io = i.join(o.select(F.col("id").alias("_oid"), "customer_id", "order_number",
                         F.col("created_at").alias("order_created_at"), "order_total", "total_qty_ordered"),
                F.col("order_id") == F.col("_oid"))
    cust = c.select(F.col("id").alias("_cid"), "first_name", "last_name", "gender", "email")
    flat = joins.dimension_join(io, cust, "customer_id", "_cid", "inner", dim_rows=c.count())
    return flat.select(
        "item_id", "order_id", "order_number", "order_created_at", "order_total", "total_qty_ordered",
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("gender").alias("customer_gender"), F.col("email").alias("customer_email"),
        "product_id", "product_sku", "product_name", F.col("price").alias("item_price"),
        F.col("qty_ordered").alias("item_qty_order"), F.col("line_total").alias("item_unit_total"))


def validate_mart(spark, data_dir, store: TableStore | None = None) -> None:
    """Check the 21 mart rules over the raw flat rows, save the report, then stop with an error if any is broken."""
    report = (store or TableStore(spark)).write(quality.mart_rule_violations(raw_flat_rows(spark, data_dir)), "mart_validation")
    quality.raise_on_violations(report)


def validate_mart_report(spark, data_dir):
    """The report that :func:`validate_mart` saves, also when it stopped."""
    store = TableStore(spark)
    try:
        validate_mart(spark, data_dir, store)
    except quality.ValidationError as stopped:
        logging.getLogger(__name__).warning("%s", stopped)
    return store.read("mart_validation")


def table_profile(spark, data_dir):
    return quality.table_profile(mart_from_sources(spark, data_dir))


# --- loads -----------------------------------------------------------------------

def landing_load(spark, data_dir, start=START, end=END):
    return warehouse.landing_load(TableStore(spark), _src(spark, data_dir), start, end,
                                  audit_seed=read_table(spark, data_dir, "load_audit"))


def ods_load(spark, data_dir):
    return warehouse.ods_load(TableStore(spark), _src(spark, data_dir),
                              audit_seed=read_table(spark, data_dir, "load_audit"))


def mart_load(spark, data_dir):
    store = TableStore(spark)
    warehouse.ods_load(store, _src(spark, data_dir), audit_seed=read_table(spark, data_dir, "load_audit"))
    return warehouse.mart_load(store).select(*MART_COLUMNS)


def warehouse_load(spark, data_dir, start=START, end=END):
    return warehouse.warehouse_load(TableStore(spark), _src(spark, data_dir), start, end,
                                    audit_seed=read_table(spark, data_dir, "load_audit")).select(*MART_COLUMNS)


def load_audit_upsert(spark, data_dir, loaded_at: datetime = datetime(2024, 1, 2, 3, 0, 0)):
    """Audit rows of an operational load, upserted into the given audit table as a new version."""
    s = _src(spark, data_dir)
    built = build_store(s["customer"], s["salesorder"], s["salesorderitem"])
    counts = None
    for name, df in built.tables().items():
        part = df.agg(F.lit(f"ods.{name}").alias("table_name"), F.count("*").alias("_n"))
        counts = part if counts is None else counts.unionByName(part)
    new_rows = counts.select("table_name", F.lit(loaded_at).cast("timestamp_ntz").alias("last_loaded"),
                             F.concat(F.lit('{"row_count": '), F.col("_n").cast("string"), F.lit("}"))
                             .alias("data_quality"))
    store = TableStore(spark, prefix="audit_job_")
    current = read_table(spark, data_dir, "load_audit")
    merged = merge.upsert_changed(current, new_rows, "table_name", ["last_loaded", "data_quality"])
    return store.write(merged.drop("action"), "load_audit")


def order_upsert(spark, data_dir, loaded_at: datetime | None = None):
    """Merge-mode order load: validated orders upserted into the stored order table, as a new version."""
    store = TableStore(spark)
    target = read_table(spark, data_dir, "order_snapshot")
    merged = merge.upsert_changed(target, ods_order(spark, data_dir), "id")
    out = store.write(merged, warehouse.ODS["salesorder"], side_columns=("action",))
    report = quality.quality_report(out, "id", null_cols=["customer_id"], negative_cols=["order_total", "total_qty_ordered"]).first()
    warehouse.upsert_audit(store, warehouse.audit_rows(
        spark, [("ods.salesorder", loaded_at or datetime.now(), report["data_quality"])]),
        read_table(spark, data_dir, "load_audit"))
    return out


# --- storage ---------------------------------------------------------------------

def hash_bucket_table(spark, data_dir, buckets: int = 16):
    store = TableStore(spark)
    return store.write(mart_from_sources(spark, data_dir), "mart_bucketed", bucket_by="item_id", buckets=buckets)


def consolidate_table(spark, data_dir):
    """Rewrite the bucketed mart as one plain table; the name switches after the write completes."""
    store = TableStore(spark)
    bucketed = hash_bucket_table(spark, data_dir)
    return store.write(bucketed, "mart_bucketed")


def table_snapshot(spark, data_dir, name: str = "changed_items_default_window"):
    store = TableStore(spark, prefix="snapshot_")
    return store.write(changed_items(spark, data_dir), name)


def batch_transform_pages(spark, data_dir):
    """The window's extracted items passed page by page through a text-cleaning page function."""
    return batch_transform(changed_items(spark, data_dir), clean_text_page)


def customer_csv_ingest(spark, data_dir):
    """Parse customer CSV records; quarantine malformed ones; append the rest to the customer source table."""
    parsed = parse_customer_records(read_table(spark, data_dir, "customer_csv_lines"))
    source = warehouse.append_customers(TableStore(spark), read_table(spark, data_dir, "shop_customer"), parsed)
    return source.where(F.col("file_name").isNotNull()).select(*parsed.rows.columns)
