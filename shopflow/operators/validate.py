"""Row validation of raw landing rows.

Each validator returns a :class:`Checked` pair: the valid rows, cleaned as the
operational store stores them, and the rejected raw rows with the first rule
they break in ``reject_reason``.  Both come from one lazy plan; nothing is
computed until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import clean_text, cut, email_matches


@dataclass(frozen=True)
class Checked:
    valid: DataFrame
    rejected: DataFrame


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is not true (NULL counts as failed), or NULL."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def _split(df: DataFrame, rules, valid_cols: list[Column]) -> Checked:
    tagged = df.withColumn("reject_reason", first_failure(rules))
    valid = tagged.where(F.col("reject_reason").isNull()).select(*valid_cols)
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return Checked(valid, rejected)


def customer_rules() -> list[tuple[str, Column]]:
    c = F.col
    gender = F.lower(clean_text("gender"))
    return [
        ("id_missing", c("id").isNotNull()),
        ("first_name_missing", c("first_name").isNotNull() & (clean_text("first_name") != "")),
        ("last_name_missing", c("last_name").isNotNull() & (clean_text("last_name") != "")),
        ("shipping_address_missing",
         c("shipping_address").isNotNull() & (clean_text("shipping_address") != "")),
        ("email_invalid", c("email").isNotNull() & email_matches(cut(clean_text("email"), 255), ignore_case=True)),
        ("gender_invalid", c("gender").isNull() | gender.isin("female", "male")),
    ]


def valid_customers(customers: DataFrame) -> Checked:
    """Required fields, e-mail pattern and gender domain; cleaned, lower-cased e-mail, capitalised gender."""
    gender = F.lower(clean_text("gender"))
    out = [
        F.col("id"),
        cut(clean_text("first_name"), 100).alias("first_name"),
        cut(clean_text("last_name"), 100).alias("last_name"),
        F.when(gender == "female", "Female").when(gender == "male", "Male").alias("gender"),
        cut(F.lower(clean_text("email")), 255).alias("email"),
        clean_text("billing_address").alias("billing_address"),
        clean_text("shipping_address").alias("shipping_address"),
    ]
    return _split(customers, customer_rules(), out)


def order_rules() -> list[tuple[str, Column]]:
    c = F.col
    complete = c("id").isNotNull()
    for name in ["customer_id", "order_number", "created_at", "modified_at", "order_total", "total_qty_ordered"]:
        complete = complete & c(name).isNotNull()
    return [
        ("incomplete", complete),
        ("modified_before_created", c("modified_at") >= c("created_at")),
        ("negative_total", c("order_total") >= 0),
        ("negative_qty", c("total_qty_ordered") >= 0),
        ("order_number_blank", cut(clean_text("order_number"), 50) != ""),
    ]


def valid_orders(orders: DataFrame) -> Checked:
    """Complete orders with non-negative amounts, modification not before creation, a cleaned order number."""
    out = [
        "id", "customer_id", cut(clean_text("order_number"), 50).alias("order_number"),
        "created_at", "modified_at", "order_total", "total_qty_ordered",
    ]
    return _split(orders, order_rules(), [F.col(x) if isinstance(x, str) else x for x in out])


def item_rules() -> list[tuple[str, Column]]:
    c = F.col
    present = c("item_id").isNotNull()
    for name in ["order_id", "product_id", "qty_ordered", "price", "line_total", "created_at", "modified_at"]:
        present = present & c(name).isNotNull()
    return [
        ("incomplete", present),
        ("negative_qty", c("qty_ordered") >= 0),
        ("negative_price", c("price") >= 0),
        ("negative_line_total", c("line_total") >= 0),
        ("modified_before_created", c("modified_at") >= c("created_at")),
    ]


def valid_items(items: DataFrame) -> Checked:
    """Keys and times present, non-negative quantity, price and line total, modification not before creation."""
    return _split(items, item_rules(), [F.col(x) for x in items.columns])


def product_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("product_id_missing", c("product_id").isNotNull()),
        ("sku_blank", c("product_sku").isNotNull() & (cut(clean_text("product_sku"), 50) != "")),
        ("name_blank", c("product_name").isNotNull() & (cut(clean_text("product_name"), 255) != "")),
    ]


def valid_products(items: DataFrame) -> Checked:
    """Candidate product rows from raw items, valid or not: id present, cleaned SKU and name non-empty."""
    out = [
        F.col("product_id"),
        cut(clean_text("product_sku"), 50).alias("product_sku"),
        cut(clean_text("product_name"), 255).alias("product_name"),
        F.col("modified_at"),
        F.col("item_id"),
    ]
    return _split(items, product_rules(), out)


def drop_incomplete(df: DataFrame, cols=("qty_ordered", "price", "line_total")) -> DataFrame:
    """Rows whose listed measures are all present."""
    return df.dropna(subset=list(cols))


def nonzero_rows(df: DataFrame, cols) -> DataFrame:
    """Rows where no listed measure equals zero; a NULL measure passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(0))
    return df.where(cond)


def conform_types(df: DataFrame, lengths: dict[str, int] | None = None, decimals: dict[str, tuple[int, int]] | None = None,
                  doubles=(), zones: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Conform columns to a target table: cut strings, round decimals, money to double, move wall-clock times.

    ``lengths`` cuts strings to n characters (a VARCHAR(n) assignment);
    ``decimals`` rounds half-up to (precision, scale); ``doubles`` are cast to
    double; ``zones`` maps a wall-clock time column to (from_zone, to_zone).
    """
    out = df
    for c, n in (lengths or {}).items():
        out = out.withColumn(c, cut(c, n))
    for c, (p, s) in (decimals or {}).items():
        out = out.withColumn(c, F.round(F.col(c), s).cast(f"decimal({p},{s})"))
    for c in doubles:
        out = out.withColumn(c, F.col(c).cast("double"))
    for c, (src, dst) in (zones or {}).items():
        out = out.withColumn(c, F.convert_timezone(F.lit(src), F.lit(dst), F.col(c)))
    return out
