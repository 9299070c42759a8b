"""Analysis jobs over the sales mart, each a function of (spark, data_dir).

Each job builds the mart lazily from the source tables in ``data_dir`` and
returns a lazy DataFrame of its result; the whole chain is one Catalyst plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import analytics, features, statistics, timeseries
from shopflow.operators.validate import nonzero_rows
from shopflow.plans.store import mart_from_sources
from shopflow.schemas import MART_COLUMNS, MEASURES


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_from_sources(spark, data_dir)


def sales_monthly(spark, data_dir):
    return analytics.sales_monthly(mart(spark, data_dir))


def sales_weekly(spark, data_dir):
    return analytics.sales_weekly(mart(spark, data_dir))


def sales_by_weekday(spark, data_dir):
    return analytics.sales_by_weekday(mart(spark, data_dir))


def product_sales(spark, data_dir):
    return analytics.product_sales(mart(spark, data_dir))


def distinct_counts(spark, data_dir):
    return analytics.distinct_counts(mart(spark, data_dir))


def gender_distribution(spark, data_dir):
    return analytics.gender_distribution(mart(spark, data_dir))


def order_total_by_gender(spark, data_dir):
    return analytics.order_total_by_gender(mart(spark, data_dir))


def order_sizes(spark, data_dir):
    return analytics.order_sizes(mart(spark, data_dir))


def order_size_by_gender(spark, data_dir):
    return analytics.order_size_by_gender(order_sizes(spark, data_dir))


def order_size_by_weekday(spark, data_dir):
    return analytics.order_size_by_weekday(spark, order_sizes(spark, data_dir))


def nonzero_mart_rows(spark, data_dir):
    return nonzero_rows(mart(spark, data_dir), MEASURES)


def describe_numeric(spark, data_dir):
    m = mart(spark, data_dir)
    return statistics.describe_numeric(m, MEASURES, nonzero_rows(m, MEASURES))


def top_email_domains(spark, data_dir):
    return analytics.top_email_domains(mart(spark, data_dir))


def rfm_base(spark, data_dir):
    return features.rfm_base(mart(spark, data_dir))


def quantile_bins(spark, data_dir):
    return features.quantile_bins(rfm_base(spark, data_dir), "monetary")


def customer_rfm(spark, data_dir):
    return features.customer_rfm(mart(spark, data_dir))


def rfm_scores_approx(spark, data_dir):
    rfm = features.customer_rfm(mart(spark, data_dir), approx=True)
    return rfm.select("customer_id", "R_score", "F_score", "M_score", "RFM_score", "segment")


def segment_counts(spark, data_dir):
    return features.segment_counts(spark, customer_rfm(spark, data_dir))


def segment_monthly_sales(spark, data_dir):
    return features.segment_monthly_sales(mart(spark, data_dir))


def top_customers(spark, data_dir):
    return features.top_customers(customer_rfm(spark, data_dir))


def top_products(spark, data_dir):
    return features.top_products(product_sales(spark, data_dir))


def sample_rows(spark, data_dir, n: int = 1000, seed: int = 42):
    return features.sample_rows(mart(spark, data_dir), n, seed).select(*MART_COLUMNS)


def mart_features(spark, data_dir):
    return features.mart_features(mart(spark, data_dir))


def daily_sales(spark, data_dir):
    return timeseries.daily_sales(mart(spark, data_dir))


def daily_sales_rolling(spark, data_dir):
    return timeseries.daily_sales_rolling(daily_sales(spark, data_dir))


def weekly_sales_rolling(spark, data_dir):
    return timeseries.weekly_sales_rolling(sales_weekly(spark, data_dir))


def order_size_rolling(spark, data_dir):
    return timeseries.order_size_rolling(order_sizes(spark, data_dir))


def product_daily_rolling(spark, data_dir):
    return timeseries.product_daily_rolling(mart(spark, data_dir))


def histogram(spark, data_dir):
    return statistics.histogram(spark, mart(spark, data_dir))


def box_stats(spark, data_dir):
    return statistics.box_stats(mart(spark, data_dir))


def density(spark, data_dir):
    return statistics.density(spark, mart(spark, data_dir))


def corr_matrix(spark, data_dir):
    return statistics.corr_matrix(mart(spark, data_dir), MEASURES)


def pearson_test(spark, data_dir):
    return statistics.pearson_test(mart(spark, data_dir))


def ols_fit(spark, data_dir):
    return statistics.ols_fit(mart(spark, data_dir))


def ols_predict(spark, data_dir):
    m = mart(spark, data_dir)
    return statistics.ols_predict(spark, m, statistics.ols_fit(m))


def mart_scan(spark, data_dir, date_from=None):
    m = mart(spark, data_dir)
    if date_from is not None:
        m = m.where(F.col("order_created_at") >= F.lit(date_from).cast("timestamp_ntz"))
    return m


def arima_forecast(spark, data_dir, steps: int = 8):
    """Eight-week forecast of total weekly sales from an ARMA(1,1) with constant."""
    from shopflow.operators.forecast import arima_forecast as fit
    weekly = sales_weekly(spark, data_dir).select(F.col("order_week_start").alias("week_start"),
                                                   F.col("total_sales").alias("sales"))
    return fit(weekly, steps=steps, min_weeks=10)


def product_weekly_forecast(spark, data_dir, steps: int = 8, min_weeks: int = 20):
    """Per-product eight-week forecasts; each product's weekly series is fitted on its own."""
    from shopflow.operators.forecast import arima_forecast as fit
    from shopflow.operators.forecast import weekly_series
    return fit(weekly_series(mart(spark, data_dir), by=["product_id"]), by=["product_id"], steps=steps,
               min_weeks=min_weeks)


def product_rfm(spark, data_dir):
    """Quintile scores of products by recency, orders and revenue."""
    return features.product_rfm(mart(spark, data_dir))


def summary_publish(spark, data_dir):
    """Replace the monthly sales summary table in one switch; returns the stored table."""
    from shopflow.sources.sinks import TableStore
    return publish_summary(TableStore(spark), mart(spark, data_dir))


def publish_summary(store, m: DataFrame) -> DataFrame:
    summary = analytics.sales_monthly(m).select(F.col("order_month").alias("month"), "total_sales",
                                                "total_orders", "total_qty")
    return store.write(summary, "monthly_sales_summary")


def mart_feature_export(spark, data_dir, path: str | None = None):
    """Write the mart with its derived features as Parquet and return what was written.

    The high-value threshold and the gender codes come from the whole mart, so it is stored once and read back for each.
    """
    from shopflow.sources.sinks import TableStore, write_parquet
    store = TableStore(spark)
    path = path or f"{store.root}/exports/mart_features"
    stored = store.write(mart(spark, data_dir), "feature_mart", publish=False)
    write_parquet(features.mart_features(stored), path)
    return spark.read.parquet(path)


def analysis_report(spark, data_dir, date_from=None, out_dir: str | None = None):
    """The analysis run: validate the mart, export features, save RFM, monthly and weekly tables, publish.

    The mart is written once and read back, so every output reads the same
    stored rows instead of recomputing the warehouse chain.  A failed rule
    stops the run before anything is saved.
    """
    from shopflow.operators import quality
    from shopflow.sources.sinks import TableStore, write_csv, write_parquet
    store = TableStore(spark)
    out_dir = out_dir or f"{store.root}/exports"
    m = mart_scan(spark, data_dir, date_from)
    stored = store.write(m, "analysis_mart", publish=False)
    quality.raise_on_violations(quality.mart_rule_violations(stored))
    store.publish()
    write_parquet(features.mart_features(stored), f"{out_dir}/mart_features")
    rfm = features.customer_rfm(stored)
    saved_rfm = store.write(rfm, "customer_rfm")
    write_csv(saved_rfm, f"{out_dir}/customer_rfm")
    write_csv(analytics.sales_monthly(stored), f"{out_dir}/sales_monthly")
    write_csv(analytics.sales_weekly(stored), f"{out_dir}/sales_weekly")
    publish_summary(store, stored)
    return saved_rfm
