"""Incremental extraction: which source rows a load window selects.

``in(x)`` means ``start <= x.modified_at < end``; a NULL time is never in.
The window predicate on a single table is pushed into the Parquet scan.  The
"item or its order changed" rules are an OR across two tables, which no scan
can take; they are written as a union of two branches, each with a pushed-down
window filter on one table and a semi join to the other.  A window's keys are
few, so they are sent to the rows of the whole tables, not the reverse.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import clean_text, cut
from shopflow.operators.joins import dimension_join

DEFAULT_START = datetime(2023, 11, 24)
DEFAULT_END = datetime(2023, 11, 25)


def _ts(v) -> Column:
    return F.lit(v).cast("timestamp_ntz")


def in_window(ts, start, end) -> Column:
    """Half-open ``[start, end)`` test for a WHERE clause (a NULL time is dropped there).

    Kept as a plain conjunction of comparisons so Spark pushes it into the
    Parquet scan and skips row groups outside the window.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.isNotNull() & (c >= _ts(start)) & (c < _ts(end))


def daily_window(run_time: datetime, days: int = 1, last_loaded: datetime | None = None):
    """The load window of a run: ``[run_time - days, run_time)``, or ``[last_loaded, last_loaded + days)``
    when resuming from a saved position."""
    if last_loaded is not None:
        return last_loaded, last_loaded + timedelta(days=days)
    return run_time - timedelta(days=days), run_time


def window_filter(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, ts: str = "modified_at") -> DataFrame:
    return df.where(in_window(ts, start, end))


def rows_with_keys(df: DataFrame, key: str, ids: DataFrame, id_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``ids``, a frame of one column with at most ``id_rows`` rows."""
    return dimension_join(df, ids.toDF("_id"), key, "_id", "left_semi", dim_rows=id_rows)


def rows_with_partner(df: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df``, a window's few, whose ``key`` occurs in ``others``, a whole table.

    The table is first reduced to the keys asked for, so it is read but not shuffled or sorted.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    n = keys.count()
    found = rows_with_keys(others.select(other_key), other_key, keys, n).distinct()
    return rows_with_keys(df, key, found, n)


def changed_items(items: DataFrame, orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct items that have an order row, where the item or one of its order rows changed."""
    item_changed = rows_with_partner(window_filter(items, start, end), "order_id", orders, "id")
    order_changed = rows_with_keys(items, "order_id", window_filter(orders, start, end).select("id"))
    return item_changed.unionByName(order_changed).distinct()


def changed_orders(orders: DataFrame, items: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct order rows that have an item, where the row itself or any of its items changed."""
    order_changed = rows_with_partner(window_filter(orders, start, end), "id", items, "order_id")
    item_changed = rows_with_keys(orders, "id", window_filter(items, start, end).select("order_id"))
    return order_changed.unionByName(item_changed).distinct()


def changed_customers(customers: DataFrame, orders: DataFrame, items: DataFrame, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Distinct customer rows of the orders :func:`changed_orders` selects."""
    ids = changed_orders(orders, items, start, end).select(F.col("customer_id").alias("_cid")).distinct()
    return customers.join(ids, F.col("id") == F.col("_cid"), "left_semi").distinct()


def extract_bounds(spark: SparkSession, tables: dict[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """Row count and key and time range per change set: name -> (rows, key column, time column or None)."""
    parts = []
    for name, (df, key, ts) in tables.items():
        t = F.col(ts) if ts else F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
            F.min(key).cast("bigint").alias("min_key"), F.max(key).cast("bigint").alias("max_key"),
            F.min(t).alias("min_modified"), F.max(t).alias("max_modified")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def touched_order_ids(orders: DataFrame, items: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct non-null order ids changed on either table."""
    a = window_filter(orders, start, end).select(F.col("id").alias("order_id"))
    b = window_filter(items, start, end).select("order_id")
    return a.unionByName(b).where(F.col("order_id").isNotNull()).distinct()


def row_json(df: DataFrame) -> Column:
    """The row as a JSON object, NULLs written as null and times as 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp_ntz", "timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def tag_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                     row_json(df).alias("row_json"))


def changed_order_closure(customers: DataFrame, orders: DataFrame, items: DataFrame, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """For every touched order: its order rows, all its item rows and its customer rows, as tagged JSON."""
    ids = touched_order_ids(orders, items, start, end).select(F.col("order_id").alias("_oid"))
    o = orders.join(ids, F.col("id") == F.col("_oid"), "left_semi").distinct()
    i = items.join(ids, F.col("order_id") == F.col("_oid"), "left_semi").distinct()
    cids = o.select(F.col("customer_id").alias("_cid")).distinct()
    c = customers.join(cids, F.col("id") == F.col("_cid"), "left_semi").distinct()
    return (tag_rows(o, "salesorder", "id").unionByName(tag_rows(i, "salesorderitem", "item_id"))
            .unionByName(tag_rows(c, "customer", "id")))


def item_driven_extract(customers: DataFrame, orders: DataFrame, items: DataFrame, start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    """Items changed in ``(start, end]``, then their orders, then those orders' customers."""
    ts = F.col("modified_at")
    changed = ts.isNotNull() & (ts > _ts(start)) & (ts <= _ts(end))
    i = items.where(changed).distinct()
    oids = i.select(F.col("order_id").alias("_oid")).distinct()
    o = orders.join(oids, F.col("id") == F.col("_oid"), "left_semi").distinct()
    cids = o.select(F.col("customer_id").alias("_cid")).distinct()
    c = customers.join(cids, F.col("id") == F.col("_cid"), "left_semi").distinct()
    return (tag_rows(o, "salesorder", "id").unionByName(tag_rows(i, "salesorderitem", "item_id"))
            .unionByName(tag_rows(c, "customer", "id")))


def created_before(orders: DataFrame, as_of) -> DataFrame:
    """Orders created on or before the day before ``as_of``."""
    return orders.where(F.to_date("created_at") <= F.date_sub(F.lit(as_of).cast("date"), 1))


def key_range_chunks(df: DataFrame, key: str, n: int = 4, min_size: int = 1000) -> DataFrame:
    """Half-open key ranges of equal width over ``[min, max + 1)`` and the rows in each.

    Each row's chunk is ``floor((key - lo) / width)``, computed against the
    one-row bounds aggregate; counting is a partial aggregation per chunk.
    """
    keyed = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("_k"))
    bounds = keyed.agg(F.min("_k").alias("_lo"), (F.max("_k") + 1).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    # Integer arithmetic throughout: 64-bit keys do not fit a double exactly.
    # ceil(a / b) for positive a is (a - 1) div b + 1.
    bounds = bounds.withColumn(
        "_w", F.when(span <= min_size, span).otherwise(F.expr(f"(_hi - _lo - 1) div {int(n)} + 1")))
    from shopflow.operators.features import attach_row
    counted = (attach_row(keyed, bounds)
               .groupBy(F.expr("(_k - _lo) div _w").cast("int").alias("chunk_id"))
               .agg(F.count("*").alias("row_count")))
    chunks = bounds.select("_lo", "_hi", "_w", F.explode(F.sequence(
        F.lit(0), F.expr("(_hi - _lo - 1) div _w").cast("int"))).alias("chunk_id"))
    return (chunks.join(counted, "chunk_id", "left")
            .select("chunk_id", (F.col("_lo") + F.col("chunk_id") * F.col("_w")).alias("start_key"),
                    F.least(F.col("_lo") + (F.col("chunk_id") + 1) * F.col("_w"), F.col("_hi")).alias("end_key"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def time_slice_chunks(spark: SparkSession, df: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                      minutes: int = 360, ts: str = "modified_at") -> DataFrame:
    """Consecutive slices of ``minutes`` from ``start`` to ``end`` and the changed rows in each.

    The slices are generated by ``spark.range``, so a long window with short
    slices is still a distributed table, not a list on the Spark driver.
    """
    start = start if isinstance(start, datetime) else datetime.fromisoformat(str(start))
    end = end if isinstance(end, datetime) else datetime.fromisoformat(str(end))
    step = minutes * 60 * 1_000_000
    total = int((end - start) / timedelta(microseconds=1))
    n = max(0, -(-total // step))
    slice_start = F.timestamp_add("MICROSECOND", F.col("id") * step, _ts(start))
    slice_end = F.least(F.timestamp_add("MICROSECOND", (F.col("id") + 1) * step, _ts(start)), _ts(end))
    slices = spark.range(n).select(F.col("id").cast("int").alias("slice_id"), slice_start.alias("slice_start"),
                                   slice_end.alias("slice_end"))
    offset = F.timestamp_diff("MICROSECOND", _ts(start), F.col(ts))
    counted = (window_filter(df, start, end, ts)
               .groupBy(F.floor(offset / F.lit(step)).cast("int").alias("slice_id"))
               .agg(F.count("*").alias("row_count")))
    return (slices.join(counted, "slice_id", "left")
            .select("slice_id", "slice_start", "slice_end",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def global_row_index(df: DataFrame, ordering: list[Column], index: str = "row_index") -> DataFrame:
    """A 0-based position of every row in the total order ``ordering``, without a single-task window.

    Rows are range-partitioned on the ordering and checkpointed, which fixes
    each row's partition.  A small table of per-partition counts (one row
    per partition) gives each partition its starting offset; within a
    partition the position follows the sort order.
    """
    from shopflow.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    sort_cols = [c for c in ordering]
    ranged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(index, F.col("_off") + local).drop("_pid", "_mid", "_off"))


def offset_pages(df: DataFrame, ordering: list[Column], size: int = 10000) -> DataFrame:
    """Rows in ``ordering`` cut into numbered pages of ``size``; the last page may be short."""
    indexed = global_row_index(df, ordering, "_r")
    return indexed.select(F.floor(F.col("_r") / size).cast("bigint").alias("page_no"),
                          F.pmod(F.col("_r"), F.lit(size)).cast("bigint").alias("page_pos"),
                          *[c for c in df.columns])


def table_diff(a: DataFrame, b: DataFrame, buckets: int = 4096) -> DataFrame:
    """Multiset differences in both directions, one row per surplus copy, tagged by side; two NULLs are equal.

    Both tables are first reduced to a row count and a checksum per bucket of
    hashed rows.  Only the rows of buckets that differ are shuffled and compared, so two loads that
    are almost equal cost little more than reading them.
    """
    # Spark's hash skips NULLs, so where they are counts too.
    places = [F.col(f"`{c}`") for c in a.columns] + [F.col(f"`{c}`").isNull() for c in a.columns]
    signed = a.withColumn("_sign", F.lit(1)).union(b.withColumn("_sign", F.lit(-1))).withColumn(
        "_bucket", F.pmod(F.xxhash64(*places), F.lit(buckets)))
    checksum = F.xxhash64(F.lit("row"), *places).cast("decimal(38,0)")
    differing = (signed.groupBy("_bucket").agg(F.sum("_sign").alias("rows"), F.sum(checksum * F.col("_sign")).alias("sum"))
                 .where("rows <> 0 OR sum <> 0").select("_bucket"))
    surplus = (signed.join(F.broadcast(differing), "_bucket", "left_semi").groupBy(*[f"`{c}`" for c in a.columns])
               .agg(F.sum("_sign").alias("_surplus")).where("_surplus <> 0"))
    sides = F.array_repeat(F.when(F.col("_surplus") > 0, "a_only").otherwise("b_only"), F.abs("_surplus").cast("int"))
    return surplus.select(F.explode(sides).alias("side"), *[f"`{c}`" for c in a.columns])


def resolve_product_keys(items: DataFrame, products: DataFrame) -> DataFrame:
    """Map items to product ids by cleaned SKU; new SKUs get ids after the highest known id.

    New SKUs are numbered in code-point order with :func:`global_row_index`,
    so no single task numbers them all.
    """
    sku = cut(clean_text("product_sku"), 50)
    keyed = items.where(F.col("item_id").isNotNull()).select("item_id", sku.alias("product_sku")).where(
        F.col("product_sku") != "")
    known = products.select("product_sku", F.col("product_id").alias("_pid"))
    new_skus = keyed.select("product_sku").distinct().join(known, "product_sku", "left_anti")
    numbered = global_row_index(new_skus, [F.col("product_sku")], "_k")
    from shopflow.operators.features import attach_row
    top = products.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("_max"))
    new_ids = attach_row(numbered, top).select("product_sku", (F.col("_max") + 1 + F.col("_k")).alias("_pid"))
    mapping = known.unionByName(new_ids)
    return keyed.join(mapping, "product_sku", "inner").select(
        "item_id", "product_sku", F.col("_pid").cast("bigint").alias("resolved_product_id"))
