"""Data-quality reports and rule checks.

Counts that read the same table are fused into one ``agg`` (one scan,
partial aggregation per task), then turned into rows with ``unpivot``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import email_matches


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, repeats and NULL rows included."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long(df: DataFrame, aggs: dict[str, Column], table: str, value: str, name_col: str = "column_name"):
    wide = df.agg(*[a.cast("bigint").alias(k) for k, a in aggs.items()])
    return wide.unpivot([], list(aggs), name_col, value).select(
        F.lit(table).alias("table_name"), name_col, value)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of each table, in one pass per table."""
    parts = [_long(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, name, "null_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def negative_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Values below zero per listed column: name -> (table, columns)."""
    parts = [_long(df, {c: F.count_if(F.col(c) < 0) for c in cols}, name, "negative_count")
             for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """Child rows with a non-null key equal to no non-null parent key (an anti join, not NOT IN)."""
    keys = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_pk")).distinct()
    orphans = child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
    return orphans.agg(F.lit(name).alias("check_name"), F.count("*").alias("orphan_count"))


def duplicate_keys(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Key values occurring in two or more rows, NULL keys left out; values as text."""
    return (df.select(key.cast("string").alias("key_value")).where(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(key_name).alias("key_name"), "key_value", "occurrences"))


def line_total_mismatch(items: DataFrame) -> DataFrame:
    """Items whose line total differs from quantity times price, computed exactly in decimal."""
    product = F.col("qty_ordered").cast("decimal(12,0)") * F.col("price")
    return items.where(F.coalesce(product != F.col("line_total"), F.lit(False)))


def order_constraint_check(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Violations per declared rule of a stored order table; every rule listed, 0 when clean.

    Duplicate and foreign-key counts come from aggregates joined back on the
    key, so no rule needs a single-task pass.  A CHECK that evaluates to NULL
    passes.
    """
    cols = ["id", "customer_id", "order_number", "created_at", "modified_at", "order_total", "total_qty_ordered"]
    dup_ids = (orders.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("_n"))
               .where("_n > 1").select(F.col("id").alias("_dup_id")))
    dup_numbers = (orders.where(F.col("order_number").isNotNull()).groupBy("order_number")
                   .agg(F.count("*").alias("_n")).where("_n > 1").select(F.col("order_number").alias("_dup_no")))
    cust_ids = customers.select(F.col("id").alias("_cid")).distinct()
    flagged = (orders
               .join(dup_ids, F.col("id") == F.col("_dup_id"), "left")
               .join(dup_numbers, F.col("order_number") == F.col("_dup_no"), "left")
               .join(cust_ids, F.col("customer_id") == F.col("_cid"), "left"))
    rules = {
        "pk_id": F.col("id").isNull() | F.col("_dup_id").isNotNull(),
        "unique_order_number": F.col("_dup_no").isNotNull(),
        **{f"not_null_{c}": F.col(c).isNull() for c in cols},
        "check_order_total": F.coalesce(F.col("order_total") < 0, F.lit(False)),
        "check_total_qty": F.coalesce(F.col("total_qty_ordered") < 0, F.lit(False)),
        "check_modified_after_created": F.coalesce(F.col("modified_at") < F.col("created_at"), F.lit(False)),
        "fk_customer_id": F.col("customer_id").isNotNull() & F.col("_cid").isNull(),
    }
    wide = flagged.agg(*[F.count_if(c).cast("bigint").alias(k) for k, c in rules.items()])
    return wide.unpivot([], list(rules), "rule", "violations")


MART_NOT_NULL = ["item_id", "order_id", "order_number", "order_created_at", "order_total", "total_qty_ordered",
                 "customer_id", "customer_name", "customer_email", "product_id", "product_sku", "product_name",
                 "item_price", "item_qty_order", "item_unit_total"]
MART_NON_NEGATIVE = ["order_total", "total_qty_ordered", "item_price", "item_unit_total"]


def mart_rule_violations(flat: DataFrame) -> DataFrame:
    """Rows breaking each mart rule; all 21 rules listed."""
    rules = {f"not_null_{c}": F.col(c).isNull() for c in MART_NOT_NULL}
    rules.update({f"non_negative_{c}": F.coalesce(F.col(c) < 0, F.lit(False)) for c in MART_NON_NEGATIVE})
    rules["gender_domain"] = F.col("customer_gender").isNotNull() & ~F.col("customer_gender").isin("Female", "Male")
    rules["email_pattern"] = F.col("customer_email").isNull() | ~email_matches("customer_email")
    wide = flat.agg(*[F.count_if(c).cast("bigint").alias(k) for k, c in rules.items()])
    return wide.unpivot([], list(rules), "rule", "violations")


class ValidationError(Exception):
    """Raised when a validation report has a failed rule."""


def raise_on_violations(report: DataFrame, value: str = "violations") -> list:
    """Collect a small rule report (one row per rule) and raise if any count is above zero."""
    rows = report.collect()
    failed = [(r[0], r[value]) for r in rows if r[value]]
    if failed:
        raise ValidationError("failed rules: " + ", ".join(f"{k}={v}" for k, v in failed))
    return rows


def quality_report(table: DataFrame, key: str, null_cols=(), negative_cols=(),
                   orphan: tuple[str, DataFrame, str] | None = None) -> DataFrame:
    """One-row JSON quality report of a table: rows, NULLs, negatives, orphans and duplicate keys."""
    aggs = [F.count("*").alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in null_cols]
    aggs += [F.count_if(F.col(c) < 0).alias(f"neg__{c}") for c in negative_cols]
    base = table.agg(*aggs)
    dups = (table.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
            .agg(F.count("*").alias("duplicates")))
    from shopflow.operators.features import attach_row
    base = attach_row(base, dups)
    if orphan is not None:
        fk, parent, pk = orphan
        orphans = orphan_count(table, fk, parent, pk, "x").select(F.col("orphan_count").alias("orphans"))
        base = attach_row(base, orphans)
    else:
        base = base.withColumn("orphans", F.lit(0).cast("bigint"))
    report = F.struct(
        F.col("row_count"),
        F.create_map(*sum([[F.lit(c), F.col(f"null__{c}")] for c in null_cols], [])).alias("null_counts")
        if null_cols else F.create_map().cast("map<string,bigint>").alias("null_counts"),
        F.create_map(*sum([[F.lit(c), F.col(f"neg__{c}")] for c in negative_cols], [])).alias("negative_counts")
        if negative_cols else F.create_map().cast("map<string,bigint>").alias("negative_counts"),
        F.col("orphans"), F.col("duplicates"))
    return base.select(F.col("row_count"), F.to_json(report).alias("data_quality"))


def table_profile(df: DataFrame, type_names: dict[str, str] | None = None) -> DataFrame:
    """Per-column profile: type, filled and missing counts, distinct values, top value and numeric moments.

    Moments and counts come from one wide aggregate.  The most frequent
    value of every column comes from one shuffle of (column, value) pairs,
    pre-counted per task, then ranked within each column.
    """
    numeric = {"bigint", "int", "double", "float", "smallint", "tinyint"}
    cols = df.columns
    types = {f.name: (type_names or {}).get(f.name, f.dataType.simpleString()) for f in df.schema.fields}
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__nn"), F.count_if(F.col(c).isNull()).alias(f"{c}__miss")]
        if types[c].split("(")[0] in numeric:
            v = F.col(c).cast("double")
            aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
                     F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    per_col = []
    for c in cols:
        is_num = types[c].split("(")[0] in numeric
        per_col.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col(f"{c}__nn").alias("non_null"), F.col(f"{c}__miss").alias("missing"),
            *[(F.col(f"{c}__{k}") if is_num else F.lit(None).cast("double")).alias(n)
              for k, n in [("mean", "mean"), ("std", "stddev"), ("min", "min_value"), ("max", "max_value")]]))
    moments = wide.select(F.explode(F.array(*per_col)).alias("s")).select("s.*")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    freq = pairs.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    # Per column: the highest count, then the smallest value having it.  Both
    # are plain aggregations (map-side combined), so a column with billions
    # of distinct values never lands in one task.
    best = freq.groupBy("column_name").agg(F.max("cnt").alias("top_count"),
                                           F.count("*").alias("distinct_count"))
    top = (freq.join(F.broadcast(best), "column_name")
           .where(F.col("cnt") == F.col("top_count"))
           .groupBy("column_name", "top_count", "distinct_count").agg(F.min("value").alias("top_value")))
    distinct = top.select("column_name", "distinct_count")
    top = top.select("column_name", "top_value", "top_count")
    return (moments.join(distinct, "column_name", "left").join(top, "column_name", "left")
            .select("column_name", "data_type", F.col("non_null").cast("bigint"), F.col("missing").cast("bigint"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    "top_value", F.col("top_count").cast("bigint"), "mean", "stddev", "min_value", "max_value"))
