"""The daily warehouse loads: landing, operational store and mart, with checks and audit.

Each layer is computed as one lazy plan from the layer below, written as a
new table version and read back, which also cuts the lineage between layers.
The layer's rules are checked on the new versions before any name switches
to them; only then are the names published, the quality report built and
the ``load_audit`` row upserted.  A failed check raises: readers keep the
previous layer, and no later layer is written or audited.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import extract, merge, quality
from shopflow.operators.joins import dimension_join
from shopflow.operators.quality import ValidationError
from shopflow.operators.validate import conform_types
from shopflow.plans.store import OperationalStore, build_mart
from shopflow.schemas import LOAD_AUDIT
from shopflow.sources.csv_records import ParsedRecords
from shopflow.sources.sinks import TableStore

LANDING = {"customer": "lz_customer", "salesorder": "lz_salesorder", "salesorderitem": "lz_salesorderitem"}
ODS = {"customer": "ods_customer", "salesorder": "ods_salesorder", "product": "ods_product",
       "salesorderitem": "ods_salesorderitem"}
MART_TABLE = "dm_sales_order_item_flat"
MART_KEY = ["item_id", "order_id"]
#: Partition column of a mart that keeps its history.
MONTH = "order_month"


def audit_rows(spark: SparkSession, rows: list[tuple[str, datetime, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, LOAD_AUDIT)


def upsert_audit(store: TableStore, new_rows: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Upsert audit rows by table_name, changing a row only when a value differs; writes a new version."""
    if store.exists("load_audit"):
        current = store.read("load_audit")
    elif seed is not None:
        current = seed
    else:
        current = new_rows.where(F.lit(False))
    merged = merge.upsert_changed(current, new_rows, "table_name", ["last_loaded", "data_quality"])
    return store.write(merged.drop("action"), "load_audit")


def save_position(store: TableStore, job: str, position: datetime, publish: bool = True) -> None:
    """Record the end of the last successful window of ``job``."""
    spark = store.spark
    row = spark.createDataFrame([(job, position)], "job string, position timestamp_ntz")
    current = store.read("load_position") if store.exists("load_position") else row.where(F.lit(False))
    merged = merge.upsert_changed(current, row, "job", ["position"]).drop("action")
    store.write(merged, "load_position", publish=publish)


def next_window(store: TableStore, job: str, run_time: datetime, days: int = 1):
    """The window a run should load: from the saved position if there is one, else the last ``days``."""
    return extract.daily_window(run_time, days, saved_position(store, job))


def saved_position(store: TableStore, job: str):
    if not store.exists("load_position"):
        return None
    rows = store.read("load_position").where(F.col("job") == job).collect()
    return rows[0]["position"] if rows else None


def select_landing(src: dict[str, DataFrame], start, end) -> dict[str, DataFrame]:
    """The three change sets of a window, as whole distinct source rows."""
    return {
        "salesorderitem": extract.changed_items(src["salesorderitem"], src["salesorder"], start, end),
        "salesorder": extract.changed_orders(src["salesorder"], src["salesorderitem"], start, end),
        "customer": extract.changed_customers(src["customer"], src["salesorder"], src["salesorderitem"],
                                              start, end),
    }


def landing_load(store: TableStore, src: dict[str, DataFrame], start, end, loaded_at: datetime | None = None,
                 audit_seed: DataFrame | None = None) -> DataFrame:
    """Copy the rows a window touches into the three landing tables; audit; advance the position."""
    spark = store.spark
    loaded_at = loaded_at or datetime.now()
    counts = []
    for name, rows in select_landing(src, start, end).items():
        written = store.write(rows, LANDING[name])
        counts.append((name, written.count()))
    upsert_audit(store, audit_rows(spark, [(f"lz.{n}", loaded_at, None) for n in LANDING]), audit_seed)
    save_position(store, "landing", extract_end(end))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def extract_end(end) -> datetime:
    return end if isinstance(end, datetime) else datetime.fromisoformat(str(end))


def ods_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for the key, unique, foreign-key and check rules of the store."""
    c, o, p, i = tables["customer"], tables["salesorder"], tables["product"], tables["salesorderitem"]

    def dup(df, key, table, rule):
        return (df.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"))

    def fk(child, col, parent, pk, table, rule):
        return (quality.orphan_count(child, col, parent, pk, rule)
                .select(F.lit(table).alias("table_name"), F.col("check_name").alias("rule"),
                        F.col("orphan_count").alias("violations")))

    def checks(df, table, rules):
        wide = df.agg(*[F.count_if(F.coalesce(~cond, F.lit(False))).cast("bigint").alias(k)
                        for k, cond in rules.items()])
        return wide.unpivot([], list(rules), "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", "violations")

    col = F.col
    parts = [
        dup(c, "id", "customer", "pk_id"),
        dup(o, "id", "salesorder", "pk_id"),
        dup(o, "order_number", "salesorder", "unique_order_number"),
        dup(p, "product_id", "product", "pk_product_id"),
        dup(p, "product_sku", "product", "unique_product_sku"),
        dup(i, "item_id", "salesorderitem", "pk_item_id"),
        fk(o, "customer_id", c, "id", "salesorder", "fk_customer_id"),
        fk(i, "order_id", o, "id", "salesorderitem", "fk_order_id"),
        fk(i, "product_id", p, "product_id", "salesorderitem", "fk_product_id"),
        checks(c, "customer", {"check_gender": col("gender").isNull() | col("gender").isin("Female", "Male")}),
        checks(o, "salesorder", {"check_order_total": col("order_total") >= 0,
                                 "check_total_qty": col("total_qty_ordered") >= 0,
                                 "check_modified_after_created": col("modified_at") >= col("created_at")}),
        checks(i, "salesorderitem", {"check_qty": col("qty_ordered") >= 0, "check_price": col("price") >= 0,
                                     "check_line_total": col("line_total") >= 0,
                                     "check_modified_after_created": col("modified_at") >= col("created_at")}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ods_quality(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Quality report (one JSON row) per operational table."""
    c, o, p, i = tables["customer"], tables["salesorder"], tables["product"], tables["salesorderitem"]
    return {
        "customer": quality.quality_report(c, "id", null_cols=["email"]),
        "salesorder": quality.quality_report(o, "id", null_cols=["customer_id"],
                                             negative_cols=["order_total", "total_qty_ordered"],
                                             orphan=("customer_id", c, "id")),
        "product": quality.quality_report(p, "product_id", null_cols=["product_sku"]),
        "salesorderitem": quality.quality_report(i, "item_id", null_cols=["order_id", "product_id"],
                                                 negative_cols=["qty_ordered", "price", "line_total"],
                                                 orphan=("order_id", o, "id")),
    }


def _check_rules(report: DataFrame) -> None:
    rows = report.collect()
    failed = [(r["table_name"], r["rule"], r["violations"]) for r in rows if r["violations"]]
    if failed:
        raise ValidationError("failed rules: " + ", ".join(f"{t}.{r}={v}" for t, r, v in failed))


def _as_json_rows(df: DataFrame, source: str, reason) -> DataFrame:
    cols = [c for c in df.columns if c not in ("reject_reason", "_status")]
    return df.select(F.lit(source).alias("source"), reason.alias("reject_reason"),
                     F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"))


def ods_load(store: TableStore, landing: dict[str, DataFrame], loaded_at: datetime | None = None,
             audit_seed: DataFrame | None = None) -> DataFrame:
    """Build, write, check and audit the four operational tables; returns their row counts.

    Parents are written first; children are pruned against the written
    parents, whose row counts are known from their files.  Each child is
    written once with a ``_status`` column (NULL when kept) and published as
    a kept view and a pruned view over the same files, so no step is
    computed twice.  Every row turned away, with its reason, lands in
    ``ods_rejected``.
    """
    from shopflow.operators import dedup, validate
    from shopflow.operators.joins import flag_missing_parent

    spark = store.spark
    loaded_at = loaded_at or datetime.now()
    vc = validate.valid_customers(landing["customer"])
    vo = validate.valid_orders(landing["salesorder"])
    vi = validate.valid_items(landing["salesorderitem"])
    vp = validate.valid_products(landing["salesorderitem"])
    # Everything is staged and published together once the rules hold.
    customers = store.write(dedup.ods_customer(vc.valid), ODS["customer"], publish=False)
    products = store.write(dedup.ods_product(vp.valid), ODS["product"], publish=False)
    n_customers, n_products = customers.count(), products.count()

    order_winners = dedup.ods_order(vo.valid)
    orders_flagged = flag_missing_parent(order_winners.withColumn("_status", F.lit(None).cast("string")),
                                         "customer_id", customers, "id", "_status", "customer_missing",
                                         dim_rows=n_customers)
    orders, order_orphans = store.write_split(orders_flagged, "_status", ODS["salesorder"], "ods_salesorder_pruned",
                                              publish=False)

    # The deduplicated orders, kept or pruned, as written: read back instead of deduplicated again.
    order_winners_written = orders.unionByName(order_orphans.drop("_status"))
    item_winners = dedup.ods_item(vi.valid).withColumn("_status", F.lit(None).cast("string"))
    items_flagged = flag_missing_parent(item_winners, "order_id", orders, "id", "_status", "order_missing",
                                        dim_rows=orders.count())
    items_flagged = flag_missing_parent(items_flagged, "product_id", products, "product_id", "_status",
                                        "product_missing", dim_rows=n_products)
    items, item_orphans = store.write_split(items_flagged, "_status", ODS["salesorderitem"],
                                            "ods_salesorderitem_pruned", publish=False)

    rejected = (_as_json_rows(vc.rejected, "customer", F.col("reject_reason"))
                .unionByName(_as_json_rows(vo.rejected, "salesorder", F.col("reject_reason")))
                .unionByName(_as_json_rows(vi.rejected, "salesorderitem", F.col("reject_reason")))
                .unionByName(_as_json_rows(vp.rejected, "product", F.col("reject_reason")))
                .unionByName(_as_json_rows(vo.valid.exceptAll(order_winners_written), "salesorder",
                                           F.lit("superseded")))
                .unionByName(_as_json_rows(order_orphans, "salesorder", F.col("_status")))
                .unionByName(_as_json_rows(item_orphans, "salesorderitem", F.col("_status"))))
    store.write(rejected, "ods_rejected", publish=False)

    written = {"customer": customers, "salesorder": orders, "product": products, "salesorderitem": items}
    _check_rules(ods_rules(written))
    store.publish()
    reports = ods_quality(written)
    together = None
    for name, rep in reports.items():
        part = rep.select(F.lit(name).alias("table_name"), "row_count", "data_quality")
        together = part if together is None else together.unionByName(part)
    counts, audit = [], []
    for row in together.collect():
        counts.append((row["table_name"], row["row_count"]))
        audit.append((f"ods.{row['table_name']}", loaded_at, row["data_quality"]))
    upsert_audit(store, audit_rows(spark, audit), audit_seed)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def flat_rows(store: TableStore) -> DataFrame:
    """The mart rows of the stored operational tables, not yet written."""
    ods = {k: store.read(v) for k, v in ODS.items()}
    return build_mart(OperationalStore(ods["customer"], ods["salesorder"], ods["product"],
                                       ods["salesorderitem"], {}),
                      customer_rows=ods["customer"].count(), product_rows=ods["product"].count())


def mart_load(store: TableStore, rows: DataFrame | None = None, loaded_at: datetime | None = None,
              audit_seed: DataFrame | None = None, side_columns: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows``, by default those of the stored operational tables, as the mart; check, report and audit it."""
    spark = store.spark
    loaded_at = loaded_at or datetime.now()
    mart = store.write(flat_rows(store) if rows is None else rows, MART_TABLE, publish=False, side_columns=side_columns)
    quality.raise_on_violations(quality.mart_rule_violations(mart))
    store.publish()
    rep = quality.quality_report(mart, "item_id", null_cols=["customer_email"],
                                 negative_cols=["order_total", "item_price", "item_unit_total"]).collect()[0]
    upsert_audit(store, audit_rows(spark, [("dm.sales_order_item_flat", loaded_at, rep["data_quality"])]),
                 audit_seed)
    return mart


def load_window(store: TableStore, src: dict[str, DataFrame], start, end, loaded_at: datetime,
                audit_seed: DataFrame | None = None) -> None:
    """Land a window's rows and build the operational store from them."""
    for name, rows in select_landing(src, start, end).items():
        store.write(rows, LANDING[name])
    upsert_audit(store, audit_rows(store.spark, [(f"lz.{n}", loaded_at, None) for n in LANDING]), audit_seed)
    ods_load(store, {k: store.read(v) for k, v in LANDING.items()}, loaded_at)


def warehouse_load(store: TableStore, src: dict[str, DataFrame], start, end, loaded_at: datetime | None = None,
                   audit_seed: DataFrame | None = None) -> DataFrame:
    """Window extraction to landing, then the operational store, then the mart; stops at a failed step."""
    loaded_at = loaded_at or datetime.now()
    load_window(store, src, start, end, loaded_at, audit_seed)
    mart = mart_load(store, loaded_at=loaded_at)
    save_position(store, "warehouse", extract_end(end))
    return mart


def start_history(store: TableStore, first_mart: DataFrame) -> None:
    """Store ``first_mart`` as the mart that merging loads add to, one partition per month of order creation."""
    store.write(first_mart.withColumn(MONTH, order_month()), MART_TABLE, partition_by=[MONTH])


def order_month() -> Column:
    return F.date_format("order_created_at", "yyyy-MM")


def merge_months(store: TableStore, delivered: DataFrame, loaded_at: datetime, audit_seed: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Merge ``delivered`` rows into the stored mart; returns the rows of the months it touches, with what happened to each, and these months.

    A month is touched if a delivered row belongs to it or had its place there
    before.  To find the latter, only the keys of the other months are read.  The merged
    months are written and checked apart, then replace the stored ones in one
    dynamic partition overwrite; the files of all other months stay as they are.  A
    run that stops within the overwrite is repeated with the same result.
    """
    delivered = store.write(delivered.withColumn(MONTH, order_month()), "dm_delivered", publish=False)
    stored = store.read(MART_TABLE)
    moved = stored.select(*MART_KEY, MONTH).join(delivered.select(*MART_KEY), MART_KEY, "left_semi")
    months = [row[0] for row in delivered.select(MONTH).union(moved.select(MONTH)).distinct().collect()]
    merged = store.write(merge.upsert_changed(stored.where(F.col(MONTH).isin(months)), delivered, MART_KEY), "dm_merged", publish=False)
    quality.raise_on_violations(quality.mart_rule_violations(merged))
    filled = {row[0] for row in merged.select(MONTH).distinct().collect()}
    if filled == set(months):
        store.replace_partitions(merged.drop("action"), MART_TABLE)
    else:
        # An overwrite can't empty a month that all rows have left.
        rest = stored.where(~F.col(MONTH).isin(months))
        store.write(rest.unionByName(merged.drop("action")), MART_TABLE, partition_by=[MONTH])
    report = quality.quality_report(merged, "item_id", null_cols=["customer_email"], negative_cols=["order_total", "item_price", "item_unit_total"]).first()
    upsert_audit(store, audit_rows(store.spark, [("dm.sales_order_item_flat", loaded_at, report["data_quality"])]), audit_seed)
    return merged, months


def mart_load_merge(store: TableStore, src: dict[str, DataFrame], start, end, loaded_at: datetime | None = None,
                    audit_seed: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Merge a window's mart rows into the stored mart; see :func:`merge_months`."""
    loaded_at = loaded_at or datetime.now()
    load_window(store, src, start, end, loaded_at, audit_seed)
    return merge_months(store, flat_rows(store), loaded_at)


def catch_up(store: TableStore, src: dict[str, DataFrame], position: datetime, now: datetime, first_mart: DataFrame,
             audit_seed: DataFrame | None = None) -> DataFrame:
    """Load every whole day from the saved position up to ``now``, each merged into the stored mart.

    ``position`` and ``first_mart`` serve the first run only.  The position
    advances after a day's merge, and merging a day again changes nothing, so
    a stopped run can always be repeated.  ``loaded_day`` tells which day's load delivered a
    row last.
    """
    if not store.exists(MART_TABLE):
        start_history(store, first_mart.withColumn("loaded_day", F.lit(None).cast("date")))
    start = saved_position(store, "catch_up") or position
    while start + timedelta(days=1) <= now:
        end = start + timedelta(days=1)
        # A store per run: what a failed run has staged is never published.
        run = TableStore(store.spark, store.root, store.prefix)
        loaded_at = datetime.now()
        load_window(run, src, start, end, loaded_at, audit_seed)
        merge_months(run, flat_rows(run).withColumn("loaded_day", F.lit(start.date())), loaded_at)
        save_position(run, "catch_up", end)
        start = end
    return TableStore(store.spark, store.root, store.prefix).read(MART_TABLE).drop(MONTH)


def append_customers(store: TableStore, customers: DataFrame, parsed: ParsedRecords) -> DataFrame:
    """Store the customer source with the parsed CSV records as further rows, and the malformed records apart.

    Rows from files carry their ``file_name`` and ``line_no``.
    """
    store.write(parsed.quarantine, "customer_csv_quarantine")
    return store.write(customers.unionByName(parsed.rows, allowMissingColumns=True), "source_customer")


def initial_load(store: TableStore, src: dict[str, DataFrame], parsed: ParsedRecords, source_zone: str,
                 audit_seed: DataFrame | None = None) -> DataFrame:
    """First load of everything: CSV customers join the source, and the mart's times move from ``source_zone`` to UTC."""
    loaded_at = datetime.now()
    customers = append_customers(store, src["customer"], parsed).select(*src["customer"].columns)
    ods_load(store, {**src, "customer": customers}, loaded_at, audit_seed)
    rows = conform_types(flat_rows(store), zones={"order_created_at": (source_zone, "UTC")})
    return mart_load(store, rows, loaded_at)


def backfill_sets(src: dict[str, DataFrame], first_day: date, last_day: date) -> dict[str, DataFrame]:
    """Each day's change sets for a range of days, tagged with ``day``, in one distributed pass.

    A row belongs to day d when it, or a related row that selects it, has
    its modified_at on day d, so an order touched on two days lands on both.
    """
    o, i, c = src["salesorder"], src["salesorderitem"], src["customer"]
    lo = F.lit(first_day).cast("date")
    hi = F.lit(last_day).cast("date")

    def day_of(df):
        d = F.to_date("modified_at")
        return df.where(F.col("modified_at").isNotNull() & (d >= lo) & (d <= hi)).withColumn("day", d)

    item_days = day_of(i).select(F.col("order_id").alias("_oid"), "day").distinct()
    order_days = day_of(o).select(F.col("id").alias("_oid"), "day").distinct()
    # Items: changed themselves (with an existing order) or their order changed that day.
    items_self = extract.rows_with_partner(day_of(i), "order_id", o, "id")
    items_by_order = dimension_join(i, order_days, "order_id", "_oid")
    items_all = items_self.unionByName(items_by_order).distinct()
    # Orders: changed themselves (with an item) or one of their items changed that day.
    orders_self = extract.rows_with_partner(day_of(o), "id", i, "order_id")
    orders_by_item = dimension_join(o, item_days, "id", "_oid")
    orders_all = orders_self.unionByName(orders_by_item).distinct()
    cust_days = orders_all.select(F.col("customer_id").alias("_cid"), "day").distinct()
    customers_all = c.join(cust_days, F.col("id") == F.col("_cid")).drop("_cid").distinct()
    return {"salesorderitem": items_all, "salesorder": orders_all, "customer": customers_all}


def landing_backfill(store: TableStore, src: dict[str, DataFrame], first_day: date, last_day: date,
                     days_per_job: int = 7, loaded_at: datetime | None = None) -> DataFrame:
    """Land every day of a past period under its day; resume from the first day not yet done.

    Days run in groups of ``days_per_job``; each group is one Spark job that
    writes its days' partitions (dynamic overwrite) and is then recorded as
    done, with its counts, in ``lz_backfill_progress``.
    """
    spark = store.spark
    loaded_at = loaded_at or datetime.now()
    days = [first_day + timedelta(days=k) for k in range((last_day - first_day).days + 1)]
    done = set()
    if store.exists("lz_backfill_progress"):
        done = {r["day"] for r in store.read("lz_backfill_progress").select("day").distinct().collect()}
    todo = [d for d in days if d not in done]
    for g in range(0, len(todo), days_per_job):
        group = todo[g:g + days_per_job]
        sets = backfill_sets(src, group[0], group[-1])
        rows = []
        for name, df in sets.items():
            part = df.where(F.col("day").isin(group))
            path = f"{store.root}/{store.name('lz_backfill_' + name)}"
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
             .parquet(path))
            rows.append(spark.read.schema(df.schema).parquet(path).where(F.col("day").isin(group)).groupBy("day").count()
                        .select("day", F.lit(name).alias("table_name"), F.col("count").alias("row_count")))
        grid = spark.createDataFrame([(d, n) for d in group for n in sets], "day date, table_name string")
        counted = rows[0]
        for r in rows[1:]:
            counted = counted.unionByName(r)
        progress = (grid.join(counted, ["day", "table_name"], "left")
                    .select("day", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at")))
        previous = store.read("lz_backfill_progress") if store.exists("lz_backfill_progress") else None
        store.write(progress if previous is None else previous.unionByName(progress), "lz_backfill_progress")
    return (store.read("lz_backfill_progress").where(F.col("day").isin(days))
            .select("day", "table_name", "row_count"))
