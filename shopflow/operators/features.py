"""Customer segmentation (RFM) and row features of the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.money import money_sum
from shopflow.functions.text import email_domain
from shopflow.operators.quantiles import exact_quantiles
from shopflow.session import materialize

QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]

# RFM segments, best first.  A score up to 100 is At Risk, up to 200 Needs
# Attention, up to 400 Potential Loyalist, up to 500 Loyal Customers, above
# that Champions (see ``segment_of``).
SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalist", "Needs Attention", "At Risk"]


def with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result to every row, by a broadcast join on a constant key."""
    return with_constant_key(df).join(F.broadcast(with_constant_key(one_row)), "_one").drop("_one")


def rfm_base(mart: DataFrame, by: tuple[str, ...] = ("customer_id", "customer_name")) -> DataFrame:
    """Per customer, or per value of ``by``: last order time, distinct orders, sales and days since the last order.

    Recency is measured to the latest order day of the whole mart, a one-row
    aggregate joined back by broadcast.  A customer with a tenth of all
    orders is pre-aggregated map-side before the shuffle on the customer key.
    """
    per_customer = mart.groupBy(*by).agg(
        F.max("order_created_at").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("item_unit_total").alias("monetary"))
    latest = mart.agg(F.max("order_created_at").alias("_latest"))
    return (attach_row(per_customer, latest)
            .withColumn("recency_days", F.datediff(F.to_date("_latest"), F.to_date("last_order_date")))
            .drop("_latest"))


def bin_from_edges(value: Column, edges: Column) -> Column:
    """Zero-based, right-closed bin: distinct edges strictly below the value, minus one, floored at 0."""
    below = F.size(F.filter(F.array_distinct(edges), lambda e: e < value))
    return F.greatest(below - 1, F.lit(0)).cast("int")


def _edges_row(df: DataFrame, cols: list[str], approx: bool) -> DataFrame:
    """One row with a sorted quintile edge array ``<col>_edges`` per column."""
    if approx:
        return df.agg(*[F.percentile_approx(F.col(c).cast("double"), QUINTILES, 10000).alias(f"{c}_edges")
                        for c in cols])
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    q = exact_quantiles(stacked, "value", QUINTILES, by="measure")
    edges = q.groupBy("measure").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("p", "q"))), lambda s: s["q"]).alias("edges"))
    return edges.agg(*[F.max(F.when(F.col("measure") == c, F.col("edges"))).alias(f"{c}_edges") for c in cols])


def segment_of(score: Column) -> Column:
    expr = (F.when(score <= 100, "At Risk").when(score <= 200, "Needs Attention")
            .when(score <= 400, "Potential Loyalist").when(score <= 500, "Loyal Customers")
            .otherwise("Champions"))
    return expr


def rfm_scores(base: DataFrame, approx: bool = False) -> DataFrame:
    """R, F and M scores from quintile bins, the combined score, segment and lifetime value.

    ``approx`` takes the edges from ``percentile_approx`` (rank error about
    1e-4 n) instead of exact quantiles, for very large customer tables.
    """
    cols = ["recency_days", "frequency", "monetary"]
    base = materialize(base)
    scored = attach_row(base, _edges_row(base, cols, approx))
    r = (5 - bin_from_edges(F.col("recency_days").cast("double"), F.col("recency_days_edges"))).cast("int")
    f = (bin_from_edges(F.col("frequency").cast("double"), F.col("frequency_edges")) + 1).cast("int")
    m = (bin_from_edges(F.col("monetary"), F.col("monetary_edges")) + 1).cast("int")
    scored = (scored.withColumn("R_score", r).withColumn("F_score", f).withColumn("M_score", m)
              .drop(*[f"{c}_edges" for c in cols]))
    score = (100 * F.col("R_score") + 10 * F.col("F_score") + F.col("M_score")).cast("int")
    avg = F.col("monetary") / F.col("frequency")
    return (scored.withColumn("RFM_score", score)
            .withColumn("segment", segment_of(F.col("RFM_score")))
            .withColumn("avg_order_value", avg)
            .withColumn("cltv_score", avg * F.col("frequency")))


RFM_COLUMNS = ["customer_id", "customer_name", "last_order_date", "frequency", "monetary", "recency_days",
               "R_score", "F_score", "M_score", "RFM_score", "segment", "avg_order_value", "cltv_score"]


def customer_rfm(mart: DataFrame, approx: bool = False) -> DataFrame:
    return rfm_scores(rfm_base(mart), approx).select(*RFM_COLUMNS)


def product_rfm(mart: DataFrame) -> DataFrame:
    """The customers' scoring rule applied to products, without segments."""
    return rfm_scores(rfm_base(mart, ("product_id", "product_name"))).select(
        "product_id", "product_name", "last_order_date", "frequency", "monetary", "recency_days",
        "R_score", "F_score", "M_score", "RFM_score")


def quantile_bins(df: DataFrame, col: str, key: str = "customer_id") -> DataFrame:
    """Zero-based quintile bin of ``col`` per row: ``key``, the value and ``bin``."""
    edges = _edges_row(df, [col], approx=False)
    return attach_row(df.select(key, col), edges).select(
        key, col, bin_from_edges(F.col(col).cast("double"), F.col(f"{col}_edges")).alias("bin"))


def segment_counts(spark: SparkSession, rfm: DataFrame) -> DataFrame:
    """Customers per segment, best first, all five segments present."""
    labels = spark.createDataFrame([(name, i + 1) for i, name in enumerate(SEGMENTS)],
                                   "segment string, segment_order int")
    counts = rfm.groupBy("segment").agg(F.count("*").alias("customers"))
    return (labels.join(F.broadcast(counts), "segment", "left")
            .select("segment", "segment_order", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("segment_order"))


def high_value_flag(mart: DataFrame, col: str = "item_unit_total", q: float = 0.8) -> DataFrame:
    """Adds ``high_value_item``: the value strictly above its ``q`` quantile over all rows."""
    threshold = exact_quantiles(mart, col, [q]).select(F.col("q").alias("_threshold"))
    return (attach_row(mart, threshold)
            .withColumn("high_value_item", F.coalesce(F.col(col) > F.col("_threshold"), F.lit(False)))
            .drop("_threshold"))


def label_encode(df: DataFrame, col: str, out: str, fill: str = "Unknown", small_labels: int = 10_000) -> DataFrame:
    """0-based position of the (NULL-filled) label among the distinct labels sorted by code point.

    The distinct labels are materialised and counted.  A few labels are
    ranked in one window and broadcast; beyond ``small_labels`` they are
    numbered with the distributed row index and joined by shuffle.
    """
    from shopflow.operators.extract import global_row_index
    label = F.coalesce(F.col(col), F.lit(fill))
    labels = materialize(df.select(label.alias("_label")).distinct())
    tagged = df.withColumn("_label", label)
    if labels.count() <= small_labels:
        ranked = labels.withColumn(out, (F.row_number().over(Window.orderBy("_label")) - 1).cast("int"))
        return tagged.join(F.broadcast(ranked), "_label").drop("_label")
    ranked = global_row_index(labels, [F.col("_label")], "_idx").select("_label", F.col("_idx").cast("int").alias(out))
    return tagged.join(ranked, "_label").drop("_label")


def date_features(df: DataFrame, ts: str = "order_created_at") -> DataFrame:
    return (df.withColumn("order_date", F.to_date(ts))
            .withColumn("order_month", F.date_format(ts, "yyyy-MM"))
            .withColumn("order_day_of_week", F.date_format(ts, "EEEE"))
            .withColumn("order_hour", F.hour(ts).cast("int")))


def mart_features(mart: DataFrame) -> DataFrame:
    """The mart plus date, high-value, e-mail-domain and gender-code features."""
    from shopflow.schemas import MART_COLUMNS
    out = date_features(mart)
    out = high_value_flag(out)
    out = out.withColumn("email_domain", email_domain("customer_email"))
    out = label_encode(out, "customer_gender", "gender_encoded")
    return out.select(*MART_COLUMNS, "order_date", "order_month", "order_day_of_week", "order_hour",
                      "high_value_item", "email_domain", "gender_encoded")


def customer_months(mart: DataFrame) -> DataFrame:
    """Per (customer, name, month): last order time, distinct orders and exact sales (decimal).

    An order belongs to one customer and one month, so order counts and
    sales add up exactly across months; RFM inputs and segment sales both
    come from this much smaller table.
    """
    return mart.groupBy("customer_id", "customer_name",
                        F.date_format("order_created_at", "yyyy-MM").alias("order_month")).agg(
        F.max("order_created_at").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("item_unit_total").cast("decimal(18,2)")).alias("sales"))


def rfm_base_from_months(months: DataFrame) -> DataFrame:
    """:func:`rfm_base` computed from :func:`customer_months` rows."""
    per_customer = months.groupBy("customer_id", "customer_name").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.sum("orders").cast("bigint").alias("frequency"),
        F.sum("sales").cast("double").alias("monetary"))
    latest = months.agg(F.max("last_order_date").alias("_latest"))
    return (attach_row(per_customer, latest)
            .withColumn("recency_days", F.datediff(F.to_date("_latest"), F.to_date("last_order_date")))
            .drop("_latest"))


def segment_monthly_sales(mart: DataFrame) -> DataFrame:
    """Sales, orders and active customers per (segment, month); each row takes its customer's segment.

    The mart is reduced once to customer-month rows (materialised); the
    segments come from those rows and join back to them, not to item rows.
    """
    from shopflow.operators.joins import dimension_join
    months = materialize(customer_months(mart))
    rfm = rfm_scores(rfm_base_from_months(months))
    seg = rfm.select(F.col("customer_id").alias("_cid"), "segment")
    tagged = dimension_join(months, seg, "customer_id", "_cid", "inner")
    return tagged.groupBy("segment", "order_month").agg(
        F.sum("sales").cast("double").alias("total_sales"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"))


def top_customers(rfm: DataFrame) -> DataFrame:
    """Top 10 by frequency, top 10 by sales and top 5 by lifetime value; ties to the smaller customer_id."""
    from shopflow.operators.ranking import top_n
    parts = []
    for ranking, col, n in [("frequency", "frequency", 10), ("monetary", "monetary", 10), ("cltv", "cltv_score", 5)]:
        best = top_n(rfm, [F.col(col).desc(), F.col("customer_id").asc()], n)
        parts.append(best.select(F.lit(ranking).alias("ranking"), "rank", "customer_id", "customer_name",
                                 F.col(col).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Top products by quantity and by revenue; ties to the smaller (product_id, product_name)."""
    from shopflow.operators.ranking import top_n
    parts = []
    for ranking, col in [("quantity", "total_qty_sold"), ("revenue", "total_revenue")]:
        best = top_n(sales, [F.col(col).desc(), F.col("product_id").asc(), F.col("product_name").asc()], n)
        parts.append(best.select(F.lit(ranking).alias("ranking"), "rank", "product_id", "product_name",
                                 "total_qty_sold", "total_revenue"))
    return parts[0].unionByName(parts[1])


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42, key: str = "item_id") -> DataFrame:
    """A repeatable uniform sample of ``min(n, rows)`` rows without replacement.

    Rows are ordered by a seeded hash of their key and the first ``n`` kept;
    the same seed and input give the same rows, and each task sends at most
    ``n`` rows to the final merge.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(order, F.col(key)).limit(n)
